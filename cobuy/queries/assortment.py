"""Assortment analyses: connected components, PageRank, communities and basket coverage."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from cobuy.operators.affinity import pair_statistics, filter_pairs_by_lift
from cobuy.operators.communities import find_communities
from cobuy.operators.coverage import select_covering_items
from cobuy.operators.mining import frequent_pairs
from cobuy.operators.network import connected_families, page_rank
from cobuy.operators.warehouses import assign_warehouses
from cobuy.queries.tables import load_visit_baskets

MIN_SHARED_BASKETS = 20


def copurchase_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the graph of frequent, high-lift article pairs."""
    pairs = pair_statistics(load_visit_baskets(spark, data_dir), MIN_SHARED_BASKETS)
    return _rename_item_to_article_id(
        connected_families(filter_pairs_by_lift(pairs, min_lift=3))
    )


def copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's PageRank in the graph of frequent pairs."""
    return _rename_item_to_article_id(
        page_rank(_build_copurchase_edges(spark, data_dir))
    )


def copurchase_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the graph of frequent pairs, for shelf and page layout."""
    return _rename_item_to_article_id(
        find_communities(_build_copurchase_edges(spark, data_dir))
    )


def covering_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select 20 articles to maximize basket coverage."""
    return _rename_item_to_article_id(
        select_covering_items(load_visit_baskets(spark, data_dir), picks=20)
    )


def assign_articles_to_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each article to one of four warehouses to reduce split shipments."""
    baskets = load_visit_baskets(spark, data_dir)
    return _rename_item_to_article_id(
        assign_warehouses(baskets, warehouses=4, max_share=Fraction("0.275"))
    )


def _build_copurchase_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = frequent_pairs(load_visit_baskets(spark, data_dir), MIN_SHARED_BASKETS)
    return pairs.selectExpr(
        "get(itemset, 0) AS item", "get(itemset, 1) AS partner", "support"
    )


def _rename_item_to_article_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("item", "article_id")
