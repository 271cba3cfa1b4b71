"""Incremental updates to stored tables, applying purchase batches in arrival order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr

from cobuy.jobs import daily_pairs
from cobuy.jobs.basket_table import BASKETS_TABLE, merge_purchases
from cobuy.jobs.itemset_store import ItemsetStore
from cobuy.plans.staging import new_scratch_path
from cobuy.queries.tables import stringify_arrays, read_table
from cobuy.sources.store import TableStore

FIRST_LOAD_END = datetime(2024, 12, 1)

_IN_FIRST_LOAD = f"received_at < TIMESTAMP_NTZ '{FIRST_LOAD_END}'"


def merge_late_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert purchases into a basket table, with one batch per arrival quarter."""
    purchases = read_table(spark, data_dir, "purchases")
    arrival_quarter = expr("string(trunc(date(received_at), 'quarter'))")
    store = TableStore(spark, new_scratch_path(spark, "store"))
    for load_id in sorted(purchases.agg(collect_set(arrival_quarter)).first()[0]) or [
        "empty"
    ]:
        merge_purchases(store, purchases.filter(arrival_quarter == load_id), load_id)
    return stringify_arrays(store.read(BASKETS_TABLE))


def update_itemsets_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine and store frequent itemsets from the initial load, then update them with later rows."""
    purchases = read_table(spark, data_dir, "purchases")
    store = ItemsetStore(
        spark, new_scratch_path(spark, "store"), min_count=20, max_size=3
    )
    store.add_purchases(purchases.filter(_IN_FIRST_LOAD), "first")
    store.add_purchases(purchases.filter(f"NOT {_IN_FIRST_LOAD}"), "second")
    return stringify_arrays(store.itemsets)


def retract_departed_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the baskets of former members and update the stored frequent itemsets."""
    store = ItemsetStore(
        spark, new_scratch_path(spark, "store"), min_count=20, max_size=3
    )
    store.add_purchases(read_table(spark, data_dir, "purchases"), "all")
    former_members = read_table(spark, data_dir, "shoppers").filter(
        "lower(trim(member_status)) = 'left'"
    )
    return stringify_arrays(store.erase_customers(former_members))


def backfill_daily_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily pair counts from the initial load, then backfill days that received new rows."""
    purchases = read_table(spark, data_dir, "purchases")
    path = new_scratch_path(spark, "daily-pairs")
    daily_pairs.build_daily_pairs(purchases.filter(_IN_FIRST_LOAD), path)
    daily_pairs.backfill_daily_pairs(purchases, path, FIRST_LOAD_END)
    return stringify_arrays(daily_pairs.read_daily_pairs(spark, path))
