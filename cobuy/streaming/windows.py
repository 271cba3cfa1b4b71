"""Frequent items and itemsets over sliding windows of purchase dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, unix_date
from pyspark.sql.streaming import StreamingQuery

from cobuy.errors import require_at_least
from cobuy.operators.baskets import VISIT_KEYS, build_baskets, filter_complete_purchases
from cobuy.operators.growth import mine
from cobuy.plans.staging import materialize, stage
from cobuy.session import session_defaults
from cobuy.sources.store import TableStore, PendingCommit
from cobuy.streaming.sink import AVAILABLE_NOW_TRIGGER, Trigger, start_store_stream

WINDOW_ITEMS_TABLE = "window_items"
WINDOW_BASKETS_TABLE = "window_baskets"
WINDOW_ITEMSETS_TABLE = "window_itemsets"

_ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def track_window_items(
    purchases: DataFrame,
    output: str,
    weeks: int,
    min_count: int,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a stream that upserts the frequent articles of each window into ``window_items``.

    Windows start every Monday and span ``weeks`` weeks. Spark's state store deduplicates articles
    within each basket and holds the running counts. There is no watermark because late rows must
    always be counted. State is therefore unbounded, so it is stored on disk in RocksDB unless the
    session configures another provider.
    """
    require_at_least(1, weeks=weeks, min_count=min_count)
    group_keys = ["window_start", "article_id"]
    partition_expr = expr("string(trunc(window_start, 'month'))")
    frequent_items_df = (
        filter_complete_purchases(purchases)
        .select(*VISIT_KEYS, "article_id")
        .dropDuplicates()
        .selectExpr("*", f"explode(sequence(0, {7 * (weeks - 1)}, 7)) AS days_back")
        .withColumn(
            "window_start", expr("date_sub(trunc(purchase_date, 'week'), days_back)")
        )
        .groupBy(*group_keys)
        .agg(count("*").alias("support"))
        .filter(col("support") >= min_count)
    )

    def upsert_batch(
        batch_df: DataFrame, store: TableStore, commit: PendingCommit
    ) -> None:
        staged_updates = stage(batch_df, labels=collect_set(partition_expr))
        affected_partitions = staged_updates.metrics["labels"]
        upserted_df = (
            store.read(WINDOW_ITEMS_TABLE, affected_partitions, empty=batch_df.schema)
            .unionByName(staged_updates.frame)
            .groupBy(*group_keys)
            .agg(F.max("support").alias("support"))
        )
        commit.replace_partitions(
            WINDOW_ITEMS_TABLE, upserted_df, partition_expr, affected_partitions
        )

    with session_defaults(purchases.sparkSession, _ROCKSDB_STATE_STORE_SETTINGS):
        return start_store_stream(
            frequent_items_df,
            output,
            upsert_batch,
            trigger,
            "update",
            weeks=weeks,
            min_count=min_count,
        )


def track_latest_itemsets(
    purchases: DataFrame,
    output: str,
    days: int,
    min_count: int,
    max_size: int,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a stream that maintains the latest window's frequent itemsets in ``window_itemsets``.

    The window spans ``days`` days and ends at the latest basket. Only baskets in that window are
    stored, so neither state size nor per-batch cost grows with history.
    """
    require_at_least(1, days=days, min_count=min_count, max_size=max_size)
    epoch_day = unix_date("purchase_date")

    def process_batch(
        batch_df: DataFrame, store: TableStore, commit: PendingCommit
    ) -> None:
        new_baskets = stage(
            build_baskets(batch_df, dedupe=True), latest_day=F.max(epoch_day)
        )
        latest_day = (
            commit.raise_note("latest_day", new_baskets.metrics["latest_day"]) or 0
        )
        window_df = materialize(
            new_baskets.frame.unionByName(
                store.read(WINDOW_BASKETS_TABLE, empty=new_baskets.frame.schema)
            )
            .filter(epoch_day > latest_day - days)
            .groupBy(*VISIT_KEYS)
            .agg(
                expr(
                    "sort_array(array_distinct(flatten(collect_list(items)))) AS items"
                )
            )
        )
        commit.replace(WINDOW_BASKETS_TABLE, window_df)
        commit.replace(
            WINDOW_ITEMSETS_TABLE, mine(window_df, min_count, max_size).itemsets
        )

    return start_store_stream(purchases, output, process_batch, trigger, days=days)
