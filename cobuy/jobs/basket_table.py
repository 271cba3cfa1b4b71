"""A basket table with one row per customer per day, maintained by upserts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit

from cobuy.operators.baskets import VISIT_KEYS, build_baskets
from cobuy.plans.staging import stage
from cobuy.sources.store import TableStore, PendingCommit

BASKETS_TABLE = "baskets"


@dataclass(frozen=True)
class DatePartitioning:
    """Partitioning by the ``week`` or ``month`` of ``purchase_date``.

    A basket's date is immutable, so an update rewrites only the affected partitions.
    """

    unit: str

    @property
    def label(self) -> Column:
        return expr(f"string(trunc(purchase_date, '{self.unit}'))")

    @property
    def touched(self) -> Column:
        """An aggregate of the distinct partition labels; its size is bounded by the date range."""
        return collect_set(self.label)


WEEKLY = DatePartitioning("week")
MONTHLY = DatePartitioning("month")


def merge_purchases(store: TableStore, purchases: DataFrame, load_id: str) -> bool:
    """Upsert a batch of purchases into the ``baskets`` table, with no limit on late arrivals.

    ``load_id`` identifies the batch. If it was already applied, this is a no-op and returns False.
    """
    applied_loads = store.note("loads", [])
    if load_id in applied_loads:
        return False
    with store.commit() as commit:
        upsert_baskets(store, commit, purchases, MONTHLY)
        commit.notes["loads"] = [*applied_loads, load_id]
    return True


def upsert_baskets(
    store: TableStore,
    commit: PendingCommit,
    purchases: DataFrame,
    partitioning: DatePartitioning,
) -> None:
    """Insert new baskets and add items to existing ones within a commit, keeping duplicate items.

    ``version`` counts the batches that contributed to a basket, and ``last_received`` is its
    latest ``received_at`` timestamp.
    """
    incoming = stage(
        build_baskets(purchases, version=lit(1), last_received=F.max("received_at")),
        labels=partitioning.touched,
    )
    labels = incoming.metrics["labels"]
    merged = (
        store.read(BASKETS_TABLE, labels, empty=incoming.frame.schema)
        .unionByName(incoming.frame)
        .groupBy(*VISIT_KEYS)
        .agg(
            expr("sort_array(flatten(collect_list(items))) AS items"),
            expr("int(sum(version)) AS version"),
            F.max("last_received").alias("last_received"),
        )
    )
    commit.replace_partitions(BASKETS_TABLE, merged, partitioning.label, labels)
    incoming.release()
