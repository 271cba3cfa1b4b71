"""Approximate analyses with known error bounds, based on sampling and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cobuy.operators import estimates
from cobuy.operators.mining import frequent_itemsets
from cobuy.plans.staging import materialize, new_scratch_path
from cobuy.queries.tables import (
    stringify_arrays,
    load_saved_itemsets,
    read_table,
    load_visit_baskets,
)
from cobuy.sources.level_files import FREQUENT


def sampled_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frequent itemsets from a 20% sample of the baskets."""
    purchases = read_table(spark, data_dir, "purchases")
    return stringify_arrays(
        estimates.sampled_itemsets(
            purchases, fraction=0.2, min_sampled_count=20, max_size=3
        )
    )


def sketch_pair_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a fixed-size sketch of all pair counts and use it to estimate saved pairs' support."""
    path = new_scratch_path(spark, "sketch")
    checkouts = read_table(spark, data_dir, "checkouts")
    estimates.PairSketch.build(checkouts, error=0.00001, confidence=0.99).save(path)
    saved_pairs = load_saved_itemsets(spark, data_dir, FREQUENT, 2)
    return stringify_arrays(
        estimates.PairSketch.load(spark, path).estimate(saved_pairs)
    )


def approx_itemset_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per frequent itemset by merging stored monthly sketches."""
    baskets = materialize(load_visit_baskets(spark, data_dir))
    monthly_sketches = estimates.monthly_reach(
        baskets, frequent_itemsets(baskets, min_count=20, max_size=3)
    )
    path = new_scratch_path(spark, "reach")
    monthly_sketches.hint("rebalance", "month_start").write.partitionBy(
        "month_start"
    ).parquet(path)
    return stringify_arrays(
        estimates.combine_reach(
            spark.read.schema(monthly_sketches.schema).parquet(path)
        )
    )


def approx_support_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate item and pair support quantiles to help choose a minimum support threshold."""
    return estimates.support_quantiles(
        load_visit_baskets(spark, data_dir), [500, 900, 990, 999]
    )
