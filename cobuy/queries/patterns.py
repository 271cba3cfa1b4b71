"""Queries for condensed, ranked and constrained itemsets."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cobuy.operators import catalogue, lattice, top, variants
from cobuy.operators.growth import mine
from cobuy.operators.mining import frequent_itemsets
from cobuy.operators.summary import summarize_baskets
from cobuy.plans.staging import new_scratch_path
from cobuy.queries.tables import stringify_arrays, read_table, load_visit_baskets
from cobuy.sources.reports import read_report, write_report


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent checkout itemsets that have no proper superset with the same support."""
    itemsets = frequent_itemsets(read_table(spark, data_dir, "checkouts"), min_count=20)
    return stringify_arrays(lattice.find_closed_itemsets(itemsets))


def maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent article itemsets that have no frequent proper superset."""
    itemsets = frequent_itemsets(load_visit_baskets(spark, data_dir), min_count=20)
    return stringify_arrays(lattice.find_maximal_itemsets(itemsets))


def minimal_generators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal generators in checkouts that imply at least one additional item."""
    checkouts = read_table(spark, data_dir, "checkouts")
    itemsets = frequent_itemsets(checkouts, min_count=20)
    return stringify_arrays(
        lattice.find_minimal_generators(itemsets, checkouts.count())
    )


def negative_border(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidates that pass pruning but fall below the minimum support."""
    checkouts = read_table(spark, data_dir, "checkouts")
    return stringify_arrays(
        lattice.find_negative_border(
            checkouts, frequent_itemsets(checkouts, min_count=20)
        )
    )


def top_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 itemsets by support for each size from two to four."""
    return stringify_arrays(
        top.mine_top_itemsets(
            load_visit_baskets(spark, data_dir), sizes=[2, 3, 4], limit=100
        )
    )


def rare_tight_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets with high all-confidence, including those below the usual minimum support."""
    checkouts = read_table(spark, data_dir, "checkouts")
    return stringify_arrays(
        variants.mine_cohesive_itemsets(
            checkouts, min_count=5, min_all_confidence=0.3, max_size=4
        )
    )


def quantity_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine multi-buy patterns, such as two units of one item with one unit of another."""
    checkouts = read_table(spark, data_dir, "checkouts")
    return stringify_arrays(
        variants.mine_multi_buy_patterns(checkouts, min_count=20, max_size=3)
    )


def high_revenue_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine article itemsets with revenue of at least 2000.00, regardless of support."""
    purchases = read_table(spark, data_dir, "purchases")
    return stringify_arrays(
        variants.mine_revenue_itemsets(purchases, Decimal("2000.00"), max_size=3)
    )


def constrained_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent cross-category bundles with a total list price of at most 100.00."""
    bundles = catalogue.affordable_bundles(
        load_visit_baskets(spark, data_dir),
        read_table(spark, data_dir, "articles"),
        min_count=20,
        max_total=Decimal("100.00"),
    )
    return stringify_arrays(bundles)


def labelled_itemset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV report of frequent pairs and triples with names and prices, then read it back."""
    mining_result = mine(load_visit_baskets(spark, data_dir), min_count=100, max_size=3)
    articles = read_table(spark, data_dir, "articles")
    labelled_itemsets = catalogue.label_itemsets(
        mining_result.itemsets.filter("k > 1"), articles
    )
    report = stringify_arrays(labelled_itemsets).withColumn(
        "basket_share", col("support") / mining_result.total
    )
    path = new_scratch_path(spark, "report")
    write_report(report, path)
    return read_report(spark, path, report.schema)


def summarize_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select frequent itemsets that compress the checkouts, each saving over 200 bits."""
    checkouts = read_table(spark, data_dir, "checkouts")
    return stringify_arrays(summarize_baskets(checkouts, min_count=20, min_bits=200))


def style_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of garment styles, ignoring colour."""
    purchases = read_table(spark, data_dir, "purchases")
    articles = read_table(spark, data_dir, "articles")
    style_baskets = catalogue.attribute_baskets(purchases, articles, "style_id")
    return stringify_arrays(frequent_itemsets(style_baskets, min_count=20, max_size=3))


def cross_level_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets across articles and all levels of the category hierarchy."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("purchases", "articles", "categories")
    )
    return stringify_arrays(
        catalogue.hierarchy_itemsets(*tables, min_count=100, max_size=3)
    )
