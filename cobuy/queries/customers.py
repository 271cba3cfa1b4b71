"""Customer analyses: segmentation, seasonality and customer journeys."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, transform

from cobuy.functions.itemsets import comma_joined
from cobuy.operators import journeys, segments
from cobuy.operators.baskets import VISIT_KEYS, build_baskets
from cobuy.operators.lookalikes import find_lookalike_customers
from cobuy.operators.promotions import promotion_lift
from cobuy.queries.tables import stringify_arrays, read_table, load_visit_baskets

STORE, ONLINE = 1, 2


def itemsets_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets per age band and compute their affinity to that band."""
    baskets = (
        load_visit_baskets(spark, data_dir)
        .join(read_table(spark, data_dir, "shoppers"), "customer_id", "left")
        .withColumn("age_band", segments.age_band(col("age")))
    )
    return stringify_arrays(
        segments.compute_segment_affinity(baskets, "age_band", min_count=20, max_size=3)
    )


def channel_contrast_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets with at least twice the relative support in stores as online, or vice versa."""
    purchases = read_table(spark, data_dir, "purchases").filter(
        col("channel").isin(STORE, ONLINE)
    )
    baskets = build_baskets(purchases, [*VISIT_KEYS, "channel"], dedupe=True)
    return stringify_arrays(
        segments.mine_contrast_itemsets(
            baskets, "channel", min_count=20, max_size=3, min_ratio=2
        )
    )


def monthly_itemset_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which itemsets became, remained or stopped being frequent each month."""
    baskets = load_visit_baskets(spark, data_dir)
    return stringify_arrays(
        segments.compute_monthly_trends(baskets, min_count=10, max_size=3)
    )


def pair_selling_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive weeks in which an article pair meets the minimum support."""
    return stringify_arrays(
        segments.find_selling_seasons(
            load_visit_baskets(spark, data_dir), min_weekly_count=3
        )
    )


def promotion_lift_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets with higher relative support while one of their articles is on promotion."""
    baskets = load_visit_baskets(spark, data_dir)
    promotions = read_table(spark, data_dir, "promotions")
    return stringify_arrays(
        promotion_lift(baskets, promotions, min_count=20, max_size=3)
    )


def lookalike_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer pairs with at least five articles in common and Jaccard similarity >= 0.5."""
    purchases = read_table(spark, data_dir, "purchases")
    return find_lookalike_customers(
        purchases, min_shared=5, min_similarity=Fraction(1, 2)
    )


def customer_history_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets, treating each customer's purchase history as one basket."""
    purchases = read_table(spark, data_dir, "purchases")
    return stringify_arrays(
        journeys.history_itemsets(purchases, min_customers=20, max_size=3)
    )


def repeat_purchase_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repeat customer count and mean repurchase interval of each frequent itemset."""
    purchases = read_table(spark, data_dir, "purchases")
    return stringify_arrays(
        journeys.repeat_purchases(purchases, min_count=20, max_size=3)
    )


def shopping_trip_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize purchases into trips with gaps of up to three days and mine frequent itemsets."""
    purchases = read_table(spark, data_dir, "purchases")
    return stringify_arrays(
        journeys.trip_itemsets(purchases, max_gap_days=3, min_count=20, max_size=3)
    )


def sequential_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent sequential patterns across customer visits, formatted like ``7,9>7``."""
    patterns = journeys.mine_sequential_patterns(
        read_table(spark, data_dir, "purchases"), min_customers=20
    )
    return patterns.withColumn(
        "pattern", array_join(transform("pattern", comma_joined), ">")
    )


def next_visit_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules linking an article in one visit to an article in the customer's next visit."""
    return journeys.next_visit_rules(
        read_table(spark, data_dir, "purchases"), min_count=20
    )
