"""Queries that replay a full table through a streaming job, restarting it after each batch."""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cobuy.jobs.basket_table import BASKETS_TABLE
from cobuy.operators.matching import ItemsetIndex
from cobuy.plans.staging import new_scratch_path
from cobuy.queries.tables import stringify_arrays, load_saved_itemsets, read_table
from cobuy.sources.level_files import CANDIDATE
from cobuy.sources.store import TableStore
from cobuy.streaming import counters, ingest, pairs, replay, windows

NUM_REPLAY_BATCHES = 3

StreamingJob = Callable[..., StreamingQuery]


def stream_ingest_purchase_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream purchase export files into a typed table, ingesting each line exactly once."""
    batches = replay.split_by_hash(
        read_table(spark, data_dir, "purchase_log"), "file_name", NUM_REPLAY_BATCHES
    )
    output_path = new_scratch_path(spark, "store")
    replay.replay_lines(
        batches, partial(ingest.ingest_purchase_lines, output=output_path)
    )
    return TableStore(spark, output_path).read(ingest.PURCHASES_TABLE)


def stream_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build baskets from the purchase feed, with a seven-day grace period for late rows."""
    store = _run_on_purchases(spark, data_dir, ingest.assemble_baskets, grace_days=7)
    return stringify_arrays(store.read(BASKETS_TABLE).drop("version"))


def stream_sliding_item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track frequent articles over four-week sliding windows."""
    store = _run_on_purchases(
        spark, data_dir, windows.track_window_items, weeks=4, min_count=20
    )
    return store.read(windows.WINDOW_ITEMS_TABLE)


def stream_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track frequent itemsets in the latest four-week window."""
    store = _run_on_purchases(
        spark,
        data_dir,
        windows.track_latest_itemsets,
        days=28,
        min_count=10,
        max_size=3,
    )
    return stringify_arrays(store.read(windows.WINDOW_ITEMSETS_TABLE))


def stream_pair_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per pair when it first reaches the minimum support."""
    store = _run_on_purchases(
        spark, data_dir, pairs.alert_on_frequent_pairs, min_count=20
    )
    return stringify_arrays(store.read(pairs.ALERTS_TABLE))


def stream_trending_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track trending pairs, decaying basket weights with a two-week half-life."""
    store = _run_on_purchases(
        spark, data_dir, pairs.track_trending_pairs, half_life_days=14, min_score=5
    )
    trending_pairs = store.read(pairs.TRENDING_TABLE)
    return stringify_arrays(
        trending_pairs.selectExpr("array(first, second) AS itemset", "score")
    )


def stream_candidate_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running support counts for a watch list of itemsets over the checkout stream."""
    candidate_index = ItemsetIndex(
        load_saved_itemsets(spark, data_dir, CANDIDATE, 3, 4, 5)
    )
    store = _run_on_checkouts(
        spark, data_dir, counters.track_watch_list, watched=candidate_index
    )
    return stringify_arrays(store.read(counters.SUPPORTS_TABLE))


def stream_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track heavy-hitter pairs (0.1% of checkouts) without storing a count for every pair."""
    thresholds = {"min_share": Fraction("0.001"), "error": Fraction("0.0002")}
    store = _run_on_checkouts(spark, data_dir, counters.track_heavy_pairs, **thresholds)
    return stringify_arrays(store.read(counters.HEAVY_PAIRS_TABLE))


def _run_on_purchases(
    spark: SparkSession, data_dir: str, job: StreamingJob, **settings
) -> TableStore:
    purchases = read_table(spark, data_dir, "purchases")
    return _run_streaming_job(
        spark,
        replay.split_by_time(purchases, "received_at", NUM_REPLAY_BATCHES),
        job,
        settings,
    )


def _run_on_checkouts(
    spark: SparkSession, data_dir: str, job: StreamingJob, **settings
) -> TableStore:
    checkouts = read_table(spark, data_dir, "checkouts")
    return _run_streaming_job(
        spark,
        replay.split_by_hash(checkouts, "basket_id", NUM_REPLAY_BATCHES),
        job,
        settings,
    )


def _run_streaming_job(
    spark: SparkSession, deliveries: list[DataFrame], job: StreamingJob, settings: dict
) -> TableStore:
    output_path = new_scratch_path(spark, "store")
    replay.replay_rows(deliveries, partial(job, output=output_path, **settings))
    return TableStore(spark, output_path)
