"""Streaming ingestion of export files into purchases, and of purchases into baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff
from pyspark.sql.streaming import StreamingQuery

from cobuy.jobs.basket_table import WEEKLY, upsert_baskets
from cobuy.operators.baskets import filter_complete_purchases
from cobuy.sources.purchase_log import (
    get_accepted_purchases,
    classify_purchase_lines,
    get_rejected_purchases,
)
from cobuy.sources.store import TableStore, PendingCommit
from cobuy.streaming.sink import AVAILABLE_NOW_TRIGGER, Trigger, start_store_stream

PURCHASES_TABLE = "purchases"
QUARANTINE_TABLE = "quarantine"
TOO_LATE_TABLE = "too_late"


def ingest_purchase_lines(
    lines: DataFrame, output: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append valid export lines to ``purchases`` and malformed lines to ``quarantine``."""

    def apply_batch(batch: DataFrame, _: TableStore, commit: PendingCommit) -> None:
        classified = classify_purchase_lines(batch)
        commit.append(PURCHASES_TABLE, get_accepted_purchases(classified))
        commit.append(QUARANTINE_TABLE, get_rejected_purchases(classified))

    return start_store_stream(lines, output, apply_batch, trigger)


def assemble_baskets(
    purchases: DataFrame,
    output: str,
    grace_days: int,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Upsert purchases into ``baskets``, routing those past the grace period to ``too_late``.

    Lateness is computed per row, so unlike a watermark it does not depend on batch boundaries.
    The stream is stateless: open baskets are already in the table, and each batch rewrites only
    the weekly partitions that are still within the grace period.
    """
    is_late = datediff(col("received_at").cast("date"), "purchase_date") > grace_days

    def apply_batch(batch: DataFrame, store: TableStore, commit: PendingCommit) -> None:
        upsert_baskets(store, commit, batch.filter(~is_late), WEEKLY)
        commit.append(TOO_LATE_TABLE, batch.filter(is_late))

    valid_purchases = filter_complete_purchases(purchases)
    return start_store_stream(
        valid_purchases, output, apply_batch, trigger, grace_days=grace_days
    )
