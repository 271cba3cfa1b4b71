"""Expansion of arrays and groups into pairs and subsets, with bounded work per row.

Chained ``explode`` steps generate rows one at a time without collecting them into an array. Wide
arrays and large groups are first split into square tiles, which are distributed across the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    posexplode,
)

from cobuy.functions.itemsets import items_after
from cobuy.plans.joins import join_lookup
from cobuy.plans.limits import EXPANSION_ROWS, WIDE_BASKET_ITEMS
from cobuy.plans.staging import materialize, stage

_TILES_PER_TASK = 16


def split_by_width(frame: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into (narrow, wide) DataFrames by the size of the array in ``column``."""
    is_wide = F.size(column) > WIDE_BASKET_ITEMS.get(frame.sparkSession)
    return frame.filter(~is_wide), frame.filter(is_wide)


def total_pair_count(column: str, wider_than: int = 0) -> Column:
    """Build an aggregate that counts the pairs in all arrays with more than ``wider_than`` items."""
    width = f"size({column})"
    return expr(
        f"ifnull(sum(if({width} > {wider_than}, {width} * ({width} - 1D) / 2, 0)), 0)"
    )


def estimate_expansion_tasks(spark: SparkSession, expected_rows: float = 0) -> int:
    """Estimate an explicit task count, since AQE sizes partitions by input and would coalesce tiles."""
    tasks_by_volume = math.ceil(expected_rows / EXPANSION_ROWS.get(spark))
    return max(spark.sparkContext.defaultParallelism, tasks_by_volume)


def repartition_for_expansion(frame: DataFrame, expected_rows: float) -> DataFrame:
    """Repartition if the expected output needs more tasks than the default parallelism."""
    spark = frame.sparkSession
    num_tasks = estimate_expansion_tasks(spark, expected_rows)
    return (
        frame.repartition(num_tasks)
        if num_tasks > estimate_expansion_tasks(spark)
        else frame
    )


def pairs_in_place(frame: DataFrame, column: str, first: str, second: str) -> DataFrame:
    """Explode each array into its pairs, in array order and without a shuffle."""
    return (
        frame.select("*", posexplode(column).alias("_position", first))
        .withColumn(second, explode(items_after(column, "_position")))
        .drop(column, "_position")
    )


def explode_pairs_tiled(
    frame: DataFrame, column: str, first: str, second: str, expected_pairs: float = 0
) -> DataFrame:
    """Return the same rows as :func:`pairs_in_place`, distributing each array's pairs across tasks."""
    spark = frame.sparkSession
    tile_size = _get_tile_size(spark)
    other_cols = [name for name in frame.columns if name != column]
    tiles = (
        frame.filter(F.size(column) > 1)
        .selectExpr("*", f"explode(sequence(1, size({column}), {tile_size})) AS _top")
        .selectExpr(
            "*", f"explode(sequence(_top, size({column}), {tile_size})) AS _left"
        )
        .select(
            *other_cols,
            F.slice(column, "_top", tile_size).alias("_firsts"),
            expr(
                f"if(_left > _top, slice({column}, _left, {tile_size}), NULL) AS _seconds"
            ),
        )
        .repartition(estimate_expansion_tasks(spark, expected_pairs))
    )
    second_items = coalesce("_seconds", items_after("_firsts", "_position"))
    return tiles.select("*", posexplode("_firsts").alias("_position", first)).select(
        *other_cols, first, explode(second_items).alias(second)
    )


def explode_pairs(
    frame: DataFrame,
    column: str,
    first: str,
    second: str,
    expected_pairs: float = 0,
    wide_pairs: float | None = None,
) -> DataFrame:
    """Explode each array into its pairs: narrow arrays in place, wide ones in tiles.

    This takes one scan for each kind. If ``wide_pairs`` is provided, a single scan is enough: all
    arrays are tiled if the wide ones exceed one task's share of the pairs, and none are otherwise.
    """
    if wide_pairs is None:
        narrow, wide = split_by_width(frame, column)
        return pairs_in_place(narrow, column, first, second).unionByName(
            explode_pairs_tiled(wide, column, first, second, expected_pairs)
        )
    if wide_pairs > expected_pairs / estimate_expansion_tasks(
        frame.sparkSession, expected_pairs
    ):
        return explode_pairs_tiled(frame, column, first, second, expected_pairs)
    return pairs_in_place(
        repartition_for_expansion(frame, expected_pairs), column, first, second
    )


def explode_subsets(frame: DataFrame, column: str, size: int, output: str) -> DataFrame:
    """Explode each array into its subsets of ``size`` items, each in array order."""
    if size == 1:
        exploded = frame.withColumn("_item", explode(column)).drop(column)
        return exploded.withColumn(output, array("_item")).drop("_item")
    item_cols = [f"_pick_{index}" for index in range(size)]
    narrow, wide = split_by_width(frame.filter(F.size(column) >= size), column)
    subset_estimate_sql = (
        f"ifnull(sum(pow(size({column}), {size})), 0) / {math.factorial(size)}D"
    )
    staged_wide = stage(wide, subsets=expr(subset_estimate_sql))
    wide = staged_wide.frame
    expected_rows = staged_wide.metrics["subsets"]
    num_tasks = estimate_expansion_tasks(frame.sparkSession, expected_rows)
    for item_col in item_cols[:-2]:
        narrow = _explode_with_tail(narrow, column, item_col)
        wide = _explode_with_tail(wide.repartition(num_tasks), column, item_col)
    subsets = pairs_in_place(narrow, column, *item_cols[-2:]).unionByName(
        explode_pairs_tiled(wide, column, *item_cols[-2:], expected_rows)
    )
    return subsets.withColumn(output, array(*item_cols)).drop(*item_cols)


def generate_pairs_per_group(
    frame: DataFrame, keys: Sequence[str], column: str, first: str, second: str
) -> DataFrame:
    """Generate ascending pairs of ``column`` values per group, for use when pairs are the final output.

    Groups are never collected into one row. Large groups are split into a grid of tiles, each with
    its own join key.
    """
    spark = frame.sparkSession
    frame = materialize(frame.select(*keys, column))
    grid_sizes = stage(
        frame.groupBy(*keys)
        .agg(ceil(count("*") / _get_tile_size(spark)).alias("_grid"))
        .filter("_grid > 1"),
        pairs=F.sum(F.pow(col("_grid") * _get_tile_size(spark), 2)),
    )
    tiled = join_lookup(frame, grid_sizes, keys, "left").selectExpr(
        *keys,
        column,
        f"pmod(xxhash64({column}), coalesce(_grid, 1))",
        "explode(sequence(0, coalesce(_grid, 1) - 1))",
    )
    join_keys = [*keys, "_top", "_left"]
    num_tasks = estimate_expansion_tasks(spark, grid_sizes.metrics["pairs"] or 0)
    left = tiled.toDF(*keys, first, "_top", "_left").repartition(num_tasks, *join_keys)
    right = tiled.toDF(*keys, second, "_left", "_top").repartition(
        num_tasks, *join_keys
    )
    return (
        left.join(right.hint("merge"), join_keys)
        .filter(col(first) < col(second))
        .select(*keys, first, second)
    )


def _explode_with_tail(frame: DataFrame, column: str, item_col: str) -> DataFrame:
    """Explode to one row per item, replacing ``column`` with the items that follow it."""
    return (
        frame.select("*", posexplode(column).alias("_position", item_col))
        .withColumn(column, items_after(column, "_position"))
        .drop("_position")
    )


def _get_tile_size(spark: SparkSession) -> int:
    return max(2, math.isqrt(EXPANSION_ROWS.get(spark) // _TILES_PER_TASK))
