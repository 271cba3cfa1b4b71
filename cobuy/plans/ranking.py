"""Ranking helpers that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
)

from cobuy.plans.joins import join_lookup
from cobuy.plans.staging import stage, stage_with_ids


def top_per_group(
    df: DataFrame, group_column: str, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based ``rank`` column.

    Spark applies the limit before and after the shuffle, so a skewed group shuffles at most
    ``limit`` rows per input task.
    """
    rank = row_number().over(Window.partitionBy(group_column).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_column: str
) -> DataFrame:
    """Add a 1-based global row number using a range-partitioned sort and per-partition offsets."""
    sorted_df = stage_with_ids(
        df.orderBy(*order_by).withColumn("_range", spark_partition_id()), "_number"
    ).frame
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows_before = coalesce(F.sum("_rows").over(preceding_window), lit(0))
    offsets = stage(
        sorted_df.groupBy("_range")
        .agg(count("*").alias("_rows"), F.min("_number").alias("_first"))
        .select("_range", (rows_before - col("_first") + 1).alias("_offset"))
    )
    return join_lookup(sorted_df, offsets, "_range").select(
        *df.columns, (col("_number") + col("_offset")).alias(rank_column)
    )


def rows_to_dataframe(source_df: DataFrame, rows: Sequence[Row]) -> DataFrame:
    """Convert a few rows collected from ``source_df`` to a DataFrame with the same schema."""
    columns = {name: [row[name] for row in rows] for name in source_df.columns}
    return source_df.sparkSession.createDataFrame(pa.table(columns), source_df.schema)
