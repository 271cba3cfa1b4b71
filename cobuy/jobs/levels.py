"""Standalone jobs for each step of a mining run, reading and writing directories of text files.

``output`` is the run directory. Each job writes a ``K<k>`` or ``C<k>`` subdirectory and returns
the written data. It fails if the subdirectory exists, unless ``overwrite`` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cobuy.errors import require_at_least
from cobuy.operators.candidates import generate_candidates
from cobuy.operators.matching import count_support
from cobuy.operators.mining import ItemCount, frequent_items, frequent_pairs
from cobuy.sources.basket_files import read_baskets
from cobuy.sources.filesystem import check_output_path
from cobuy.sources.level_files import (
    CANDIDATE,
    FREQUENT,
    Level,
    read_candidates,
    read_itemsets,
    write_candidates,
    write_itemsets,
)


def count_items(
    spark: SparkSession,
    baskets: str,
    output: str,
    min_count: int,
    *,
    count: ItemCount = "occurrences",
    has_id: bool = True,
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Count the items in basket files and write those that reach ``min_count`` to ``K1``."""
    level_path = _prepare_output_path(spark, Level(FREQUENT, 1), output, overwrite)
    baskets_df = read_baskets(spark, baskets, has_id=has_id, strict=strict)
    write_itemsets(
        frequent_items(baskets_df, min_count, count), level_path, overwrite=overwrite
    )
    return read_itemsets(spark, level_path, 1)


def count_pairs(
    spark: SparkSession,
    baskets: str,
    saved_level: str,
    output: str,
    min_count: int,
    *,
    has_id: bool = True,
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Count pairs of the saved level-1 items and write the frequent pairs to ``K2``."""
    level_path = _prepare_output_path(spark, Level(FREQUENT, 2), output, overwrite)
    baskets_df = read_baskets(spark, baskets, has_id=has_id, strict=strict)
    pairs = frequent_pairs(baskets_df, min_count, read_itemsets(spark, saved_level, 1))
    write_itemsets(pairs, level_path, overwrite=overwrite)
    return read_itemsets(spark, level_path, 2)


def derive_candidates(
    spark: SparkSession,
    saved_level: str,
    output: str,
    size: int,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Generate candidate itemsets from saved level ``size - 1`` and write them to ``C<size>``."""
    require_at_least(2, size=size)
    level_path = _prepare_output_path(spark, Level(CANDIDATE, size), output, overwrite)
    candidates = generate_candidates(read_itemsets(spark, saved_level, size - 1), size)
    write_candidates(candidates, level_path, overwrite=overwrite)
    return read_candidates(spark, level_path, size)


def count_candidates(
    spark: SparkSession,
    baskets: str,
    candidates: str,
    output: str,
    size: int,
    min_count: int,
    *,
    has_id: bool = True,
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Count saved candidates in basket files and write the frequent ones to ``K<size>``."""
    require_at_least(1, size=size, min_count=min_count)
    level_path = _prepare_output_path(spark, Level(FREQUENT, size), output, overwrite)
    baskets_df = read_baskets(spark, baskets, has_id=has_id, strict=strict)
    frequent = count_support(
        baskets_df, read_candidates(spark, candidates, size), min_count
    )
    write_itemsets(frequent, level_path, overwrite=overwrite)
    return read_itemsets(spark, level_path, size)


def advance_level(
    spark: SparkSession,
    baskets: str,
    saved_level: str,
    output: str,
    size: int,
    min_count: int,
    *,
    has_id: bool = True,
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Extend a saved run by one level: generate ``C<size>``, then count support for ``K<size>``."""
    require_at_least(1, min_count=min_count)
    _prepare_output_path(spark, Level(FREQUENT, size), output, overwrite)
    derive_candidates(spark, saved_level, output, size, overwrite=overwrite)
    candidates_path = Level(CANDIDATE, size).path(output)
    options = {"has_id": has_id, "strict": strict, "overwrite": overwrite}
    return count_candidates(
        spark, baskets, candidates_path, output, size, min_count, **options
    )


def _prepare_output_path(
    spark: SparkSession, level: Level, output: str, overwrite: bool
) -> str:
    check_output_path(spark, level.path(output), overwrite)
    return level.path(output)
