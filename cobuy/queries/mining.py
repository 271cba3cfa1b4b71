"""Basket, support and frequent itemset queries over the typed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, trunc

from cobuy.operators import baskets, mining
from cobuy.operators.candidates import join_candidates
from cobuy.operators.growth import mine
from cobuy.operators.lattice import sweep_thresholds
from cobuy.operators.matching import match_itemsets
from cobuy.queries.tables import (
    stringify_arrays,
    load_saved_itemsets,
    read_table,
    load_visit_baskets,
)
from cobuy.sources.level_files import CANDIDATE, FREQUENT


def build_weekly_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one basket of distinct articles per customer and week."""
    purchases = read_table(spark, data_dir, "purchases")
    purchases_with_week = purchases.withColumn(
        "week_start", trunc("purchase_date", "week")
    )
    group_keys = ["week_start", "customer_id"]
    return stringify_arrays(
        baskets.build_baskets(
            purchases_with_week, group_keys, dedupe=True, units=count("*")
        )
    )


def basket_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate all combinations of three distinct items in each checkout."""
    return stringify_arrays(
        baskets.basket_subsets(read_table(spark, data_dir, "checkouts"), 3)
    )


def item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items with at least 100 units sold, flagging those in at least 100 baskets."""
    item_counts = mining.count_items(read_table(spark, data_dir, "checkouts"))
    return item_counts.filter("occurrences >= 100").selectExpr(
        "*", "support >= 100 AS frequent"
    )


def frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article pairs that co-occur in at least two daily customer baskets."""
    return stringify_arrays(
        mining.frequent_pairs(load_visit_baskets(spark, data_dir), min_count=2).drop(
            "k"
        )
    )


def trim_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove infrequent items and keep checkouts with at least two remaining items."""
    return stringify_arrays(
        baskets.trim_baskets(read_table(spark, data_dir, "checkouts"), min_count=20)
    )


def join_candidates_unpruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-join saved triples into unpruned candidates and count each one's missing subsets."""
    return stringify_arrays(
        join_candidates(load_saved_itemsets(spark, data_dir, FREQUENT, 3), size=4).drop(
            "k"
        )
    )


def match_baskets_to_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match saved candidates of three to five items to the checkouts that contain them."""
    candidates = load_saved_itemsets(spark, data_dir, CANDIDATE, 3, 4, 5)
    return stringify_arrays(
        match_itemsets(read_table(spark, data_dir, "checkouts"), candidates)
    )


def mine_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of all sizes from checkouts."""
    return stringify_arrays(
        mining.frequent_itemsets(read_table(spark, data_dir, "checkouts"), min_count=20)
    )


def dense_brand_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine brand baskets per customer and day (few string items, nearly all itemsets frequent)."""
    order_lines = (
        read_table(spark, data_dir, "lineitem")
        .join(read_table(spark, data_dir, "part"), expr("l_partkey = p_partkey"))
        .join(read_table(spark, data_dir, "orders"), expr("l_orderkey = o_orderkey"))
        .selectExpr("date(o_orderdate) AS day", "o_custkey", "p_brand")
    )
    brand_baskets = baskets.build_baskets(
        order_lines, ["day", "o_custkey"], "p_brand", dedupe=True
    )
    return stringify_arrays(
        mining.frequent_itemsets(brand_baskets, min_count=15, max_size=4)
    )


def mine_across_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets from the union of purchases and checkouts, with per-feed support."""
    support_cols = ["purchase_support", "checkout_support"]
    purchases = load_visit_baskets(spark, data_dir).selectExpr("items", "1", "0")
    checkouts = baskets.normalize_baskets(read_table(spark, data_dir, "checkouts"))
    combined_baskets = purchases.union(checkouts.selectExpr("items", "0", "1")).toDF(
        "items", *support_cols
    )
    return stringify_arrays(
        mine(combined_baskets, min_count=100, max_size=3, sums=support_cols).itemsets
    )


def basket_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the basket size distribution, with pair and triple counts for each size."""
    purchases = read_table(spark, data_dir, "purchases")
    return baskets.basket_size_distribution(
        baskets.build_baskets(purchases, dedupe=True, units=count("*"))
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidates and frequent itemsets per level at six support thresholds."""
    return sweep_thresholds(
        load_visit_baskets(spark, data_dir), [10, 20, 50, 100, 200, 500], max_size=3
    )
