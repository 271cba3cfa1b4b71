"""CLI command handlers. Each takes a SparkSession, paths and scalar arguments.

The text-file jobs already have that signature. The functions here wrap the jobs that take
DataFrames by reading Parquet tables or streaming from a directory.
"""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from cobuy.jobs import basket_table, daily_pairs, levels, loading, runs
from cobuy.jobs.itemset_store import ItemsetStore
from cobuy.operators.baskets import CHECKOUTS_SCHEMA, PURCHASES_SCHEMA
from cobuy.operators.matching import ItemsetIndex
from cobuy.queries.listing import get_all_analyses
from cobuy.sources.filesystem import check_output_path, get_save_mode
from cobuy.sources.level_files import read_run_lines
from cobuy.sources.lines import stream_lines
from cobuy.sources.store import TableStore
from cobuy.streaming import counters, ingest, pairs, windows
from cobuy.streaming.sink import AVAILABLE_NOW_TRIGGER, Trigger


def run_analysis(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str,
    *,
    overwrite: bool = False,
) -> None:
    """Run a built-in analysis on a directory of tables and write the result as Parquet."""
    analyses = get_all_analyses()
    if name not in analyses:
        raise ValueError(
            f"unknown analysis {name}; choose from {', '.join(sorted(analyses))}"
        )
    check_output_path(spark, output, overwrite)
    analyses[name](spark, data_dir).write.mode(get_save_mode(overwrite)).parquet(output)


def export_baskets(
    spark: SparkSession,
    table: str,
    output: str,
    *,
    has_id: bool = True,
    overwrite: bool = False,
) -> None:
    """Export a Parquet table with basket_id and items columns as basket files."""
    loading.export_baskets(
        spark.read.parquet(table), output, has_id=has_id, overwrite=overwrite
    )


def merge_purchases(spark: SparkSession, purchases: str, store: str, load: str) -> None:
    """Upsert a named batch of purchases into the basket table, unless already applied."""
    basket_table.merge_purchases(
        TableStore(spark, store), spark.read.parquet(purchases), load
    )


def update_itemsets(
    spark: SparkSession,
    purchases: str,
    store: str,
    load: str,
    max_size: int,
    min_count: int,
) -> None:
    """Update stored baskets and frequent itemsets with a named batch of purchases."""
    itemset_store = ItemsetStore(spark, store, min_count, max_size)
    itemset_store.add_purchases(spark.read.parquet(purchases), load)


def erase_customers(
    spark: SparkSession, customers: str, store: str, max_size: int, min_count: int
) -> None:
    """Delete the given customers' stored baskets and update the stored frequent itemsets."""
    ItemsetStore(spark, store, min_count, max_size).erase_customers(
        spark.read.parquet(customers)
    )


def build_daily_pairs(
    spark: SparkSession, purchases: str, output: str, *, overwrite: bool = False
) -> None:
    """Write a table of daily pair counts."""
    daily_pairs.build_daily_pairs(
        spark.read.parquet(purchases), output, overwrite=overwrite
    )


def backfill_daily_pairs(
    spark: SparkSession, purchases: str, output: str, since: str
) -> None:
    """Recompute pair counts for days with purchases received since an ISO date or timestamp."""
    received_since = datetime.fromisoformat(since)
    daily_pairs.backfill_daily_pairs(
        spark.read.parquet(purchases), output, received_since
    )


def stream_ingest(
    spark: SparkSession, inbox: str, store: str, *, every: str = ""
) -> None:
    """Ingest incoming purchase export files into a typed table."""
    lines = stream_lines(spark, inbox)
    ingest.ingest_purchase_lines(lines, store, _get_trigger(every)).awaitTermination()


def stream_baskets(
    spark: SparkSession, inbox: str, store: str, grace_days: int, *, every: str = ""
) -> None:
    """Aggregate a stream of purchases into baskets."""
    stream = _read_purchase_stream(spark, inbox)
    ingest.assemble_baskets(
        stream, store, grace_days, _get_trigger(every)
    ).awaitTermination()


def stream_window_items(
    spark: SparkSession,
    inbox: str,
    store: str,
    weeks: int,
    min_count: int,
    *,
    every: str = "",
) -> None:
    """Track frequent items over sliding windows of the given number of weeks."""
    stream = _read_purchase_stream(spark, inbox)
    windows.track_window_items(
        stream, store, weeks, min_count, _get_trigger(every)
    ).awaitTermination()


def stream_itemsets(
    spark: SparkSession,
    inbox: str,
    store: str,
    days: int,
    max_size: int,
    min_count: int,
    *,
    every: str = "",
) -> None:
    """Track frequent itemsets over the most recent days."""
    stream = _read_purchase_stream(spark, inbox)
    query = windows.track_latest_itemsets(
        stream, store, days, min_count, max_size, _get_trigger(every)
    )
    query.awaitTermination()


def stream_alerts(
    spark: SparkSession, inbox: str, store: str, min_count: int, *, every: str = ""
) -> None:
    """Emit one alert per pair when it becomes frequent."""
    stream = _read_purchase_stream(spark, inbox)
    pairs.alert_on_frequent_pairs(
        stream, store, min_count, _get_trigger(every)
    ).awaitTermination()


def stream_trending(
    spark: SparkSession,
    inbox: str,
    store: str,
    half_life_days: float,
    min_score: float,
    *,
    every: str = "",
) -> None:
    """Track trending pairs, applying exponential time decay to older baskets."""
    stream = _read_purchase_stream(spark, inbox)
    query = pairs.track_trending_pairs(
        stream, store, half_life_days, min_score, _get_trigger(every)
    )
    query.awaitTermination()


def stream_watch_list(
    spark: SparkSession, inbox: str, run: str, store: str, *, every: str = ""
) -> None:
    """Track running support counts over a checkout stream for all itemsets in a saved run."""
    watch_list = ItemsetIndex(read_run_lines(spark, run))
    stream = spark.readStream.schema(CHECKOUTS_SCHEMA).parquet(inbox)
    counters.track_watch_list(
        stream, store, watch_list, _get_trigger(every)
    ).awaitTermination()


def stream_heavy_pairs(
    spark: SparkSession,
    inbox: str,
    store: str,
    min_share: Fraction,
    error: Fraction,
    *,
    every: str = "",
) -> None:
    """Track approximate heavy-hitter pairs in a checkout stream."""
    stream = spark.readStream.schema(CHECKOUTS_SCHEMA).parquet(inbox)
    counters.track_heavy_pairs(
        stream, store, min_share, error, _get_trigger(every)
    ).awaitTermination()


def _read_purchase_stream(spark: SparkSession, inbox: str) -> DataFrame:
    return spark.readStream.schema(PURCHASES_SCHEMA).parquet(inbox)


def _get_trigger(every: str) -> Trigger:
    return {"processingTime": every} if every else AVAILABLE_NOW_TRIGGER


COMMANDS = {
    "prepare": runs.prepare_basket_files,
    "mine": runs.mine_basket_files,
    "mine-share": runs.mine_by_share,
    "mine-log": runs.mine_purchase_files,
    "count-items": levels.count_items,
    "count-pairs": levels.count_pairs,
    "candidates": levels.derive_candidates,
    "count-candidates": levels.count_candidates,
    "advance": levels.advance_level,
    "load-purchases": loading.load_purchase_files,
    "load-baskets": loading.load_basket_files,
    "export-baskets": export_baskets,
    "import-run": loading.import_run,
    "merge-purchases": merge_purchases,
    "update-itemsets": update_itemsets,
    "erase-customers": erase_customers,
    "build-daily-pairs": build_daily_pairs,
    "backfill-daily-pairs": backfill_daily_pairs,
    "stream-ingest": stream_ingest,
    "stream-baskets": stream_baskets,
    "stream-window-items": stream_window_items,
    "stream-itemsets": stream_itemsets,
    "stream-alerts": stream_alerts,
    "stream-trending": stream_trending,
    "stream-watch-list": stream_watch_list,
    "stream-heavy-pairs": stream_heavy_pairs,
    "analyse": run_analysis,
}
