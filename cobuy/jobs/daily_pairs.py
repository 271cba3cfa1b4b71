"""A Parquet table of daily pair counts that can be summed to get support for any date range."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cobuy.operators.baskets import (
    build_baskets,
    filter_complete_purchases,
    count_all_pairs,
)
from cobuy.plans.joins import join_lookup
from cobuy.plans.staging import stage
from cobuy.sources.filesystem import check_output_path

SCHEMA = "purchase_date DATE, itemset ARRAY<BIGINT>, support BIGINT, backfilled BOOLEAN"


def build_daily_pairs(
    purchases: DataFrame, output: str, *, overwrite: bool = False
) -> None:
    """Write pair counts for every day in ``purchases``, partitioned by ``purchase_date``."""
    check_output_path(purchases.sparkSession, output, overwrite)
    _write_daily_pairs(purchases, output, backfilled=False)


def backfill_daily_pairs(
    purchases: DataFrame, output: str, received_since: datetime
) -> None:
    """Recompute only the date partitions with rows received at or after ``received_since``.

    ``purchases`` must also include earlier rows, since a late-arriving row can extend an existing
    basket. Each affected partition is fully overwritten, so the backfill is idempotent.
    """
    valid_purchases = filter_complete_purchases(purchases)
    recent = valid_purchases.filter(
        f"received_at >= TIMESTAMP_NTZ '{received_since.isoformat()}'"
    )
    dates = stage(recent.select("purchase_date").distinct())
    _write_daily_pairs(
        join_lookup(valid_purchases, dates, "purchase_date", "left_semi"),
        output,
        backfilled=True,
    )


def read_daily_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read the table with columns ``purchase_date, itemset, support, backfilled``."""
    df = spark.read.schema(SCHEMA).parquet(str(path))
    return df.select("purchase_date", "itemset", "support", "backfilled")


def _write_daily_pairs(purchases: DataFrame, path: str, backfilled: bool) -> None:
    (
        count_all_pairs(build_baskets(purchases, dedupe=True), by=["purchase_date"])
        .selectExpr("purchase_date", "array(first, second) AS itemset", "support")
        .withColumn("backfilled", lit(backfilled))
        .hint("rebalance", "purchase_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if backfilled else "static")
        .partitionBy("purchase_date")
        .parquet(str(path))
    )
