"""Read and write the level directories of a saved mining run.

``K<k>`` stores the frequent ``k``-itemsets as ``item,...,item,support`` lines, and ``C<k>``
stores the candidates as ``item,...,item`` lines. Only files whose name starts with ``part`` are
treated as data; markers, checksums and leftover files are ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    lit,
    sort_array,
    when,
)

from cobuy.functions.itemsets import comma_joined
from cobuy.functions.parsing import all_parsed, prevent_inlining, parse_integer_fields
from cobuy.plans.joins import union_all
from cobuy.sources.filesystem import Location
from cobuy.sources.lines import read_lines, write_lines

FREQUENT = "frequent"
CANDIDATE = "candidate"

_FOLDER_LETTERS = {FREQUENT: "K", CANDIDATE: "C"}
_FOLDER_NAME_PATTERN = re.compile(r"([KC])([1-9][0-9]{0,8})")
_DATA_FILE_PREFIX = "part"


@dataclass(frozen=True)
class Level:
    """One directory of a run, containing the frequent or candidate itemsets of one size."""

    kind: str
    size: int

    @property
    def name(self) -> str:
        return f"{_FOLDER_LETTERS[self.kind]}{self.size}"

    def path(self, run_path: str) -> str:
        return f"{str(run_path).rstrip('/')}/{self.name}"


def list_saved_levels(spark: SparkSession, run_path: str) -> list[Level]:
    """List the levels saved under ``run_path``."""
    kind_by_letter = {letter: kind for kind, letter in _FOLDER_LETTERS.items()}
    matches = map(_FOLDER_NAME_PATTERN.fullmatch, Location(spark, run_path).names())
    return [
        Level(kind_by_letter[match[1]], int(match[2])) for match in matches if match
    ]


def read_run_lines(spark: SparkSession, run_path: str) -> DataFrame:
    """Read all data lines of a run as ``kind, k, file_name, line, itemset, support``.

    ``itemset`` is null for lines that are invalid for their level.
    """
    level_dfs = [
        _read_level_lines(spark, level.path(run_path), level.kind, level.size)
        for level in list_saved_levels(spark, run_path)
    ]
    if not level_dfs:
        level_dfs = [
            spark.createDataFrame(
                [], "kind STRING, k INT, file_name STRING, line STRING"
            )
        ]
    return _parse_level_lines(union_all(level_dfs))


def read_itemsets(spark: SparkSession, path: str, size: int | None = None) -> DataFrame:
    """Read the valid lines of a ``K`` directory as ``k, itemset, support``, keeping duplicates.

    Pass the level's ``size`` to also drop truncated lines.
    """
    parsed = _parse_level_lines(_read_level_lines(spark, path, FREQUENT, size))
    return parsed.filter("itemset IS NOT NULL").select("k", "itemset", "support")


def read_candidates(
    spark: SparkSession, path: str, size: int | None = None
) -> DataFrame:
    """Read the valid lines of a ``C`` directory as ``k, itemset``, keeping duplicates."""
    parsed = _parse_level_lines(_read_level_lines(spark, path, CANDIDATE, size))
    return parsed.filter("itemset IS NOT NULL").select("k", "itemset")


def is_level_folder(folder: Column, kind: str) -> Column:
    """Return whether ``folder`` exactly matches the naming pattern for levels of this kind."""
    return folder.startswith(_FOLDER_LETTERS[kind]) & folder.rlike(
        rf"\A{_FOLDER_NAME_PATTERN.pattern}\z"
    )


def parse_archived_levels(archive: DataFrame, kind: str) -> DataFrame:
    """Parse the valid itemsets of the given kind from ``folder, file_name, line`` rows."""
    lines = archive.filter(is_level_folder(col("folder"), kind)).withColumns(
        {"kind": lit(kind), "k": expr("try_cast(substring(folder, 2) AS INT)")}
    )
    return (
        _parse_level_lines(lines)
        .filter("itemset IS NOT NULL")
        .select("k", "itemset", "support")
    )


def write_itemsets(itemsets: DataFrame, path: str, *, overwrite: bool = False) -> None:
    """Write frequent itemsets of one size as a ``K`` directory."""
    line = concat_ws(",", comma_joined("itemset"), "support")
    write_lines(itemsets.select(line.alias("line")), path, overwrite=overwrite)


def write_candidates(
    candidates: DataFrame, path: str, *, overwrite: bool = False
) -> None:
    """Write candidate itemsets of one size as a ``C`` directory."""
    line = comma_joined("itemset")
    write_lines(candidates.select(line.alias("line")), path, overwrite=overwrite)


def clear_stale_levels(
    spark: SparkSession, run_path: str, written_levels: list[Level]
) -> None:
    """Truncate levels left by an earlier run that are not in ``written_levels``."""
    for level in set(list_saved_levels(spark, run_path)) - set(written_levels):
        write_lines(
            spark.range(0).selectExpr("'' AS line"),
            level.path(run_path),
            overwrite=True,
        )


def _read_level_lines(
    spark: SparkSession, path: str, kind: str, size: int | None
) -> DataFrame:
    return read_lines(spark, path).withColumns(
        {"kind": lit(kind), "k": lit(size).cast("int")}
    )


def _parse_level_lines(lines: DataFrame) -> DataFrame:
    size, numbers = col("k"), col("_numbers")
    item_count = F.size(numbers) - (col("kind") == FREQUENT).cast("int")
    itemset = sort_array(array_distinct(F.slice(numbers, 1, size)))
    is_valid = all_parsed(numbers) & (item_count == size) & (F.size(itemset) == size)
    return (
        lines.filter(col("file_name").startswith(_DATA_FILE_PREFIX))
        .withColumn("_numbers", prevent_inlining(parse_integer_fields(col("line"))))
        .withColumn("k", coalesce(size, greatest(item_count, lit(1))))
        .select(
            "kind",
            "k",
            "file_name",
            "line",
            when(is_valid, itemset).alias("itemset"),
            when(is_valid, get(numbers, size)).alias("support"),
        )
    )
