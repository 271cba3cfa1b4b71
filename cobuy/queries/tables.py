"""Retail table loaders and output formatting shared by all queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from cobuy.functions.itemsets import comma_joined
from cobuy.operators.baskets import build_baskets
from cobuy.plans.staging import new_scratch_path
from cobuy.sources.level_files import CANDIDATE, FREQUENT, Level, parse_archived_levels
from cobuy.sources.lines import write_lines

LEVEL_TABLES = {FREQUENT: "itemset_lines", CANDIDATE: "candidate_lines"}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_visit_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load purchases as one basket of distinct articles per customer and day."""
    return build_baskets(read_table(spark, data_dir, "purchases"), dedupe=True)


def load_saved_itemsets(
    spark: SparkSession, data_dir: str, kind: str, *sizes: int
) -> DataFrame:
    """Load valid itemsets from the archived K or C folders, optionally filtered by size."""
    archive = read_table(spark, data_dir, LEVEL_TABLES[kind])
    if sizes:
        archive = archive.filter(
            col("folder").isin([Level(kind, size).name for size in sizes])
        )
    return parse_archived_levels(archive, kind)


def export_text_folder(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Export an archive table as text files and return the path. File names are not preserved."""
    path = new_scratch_path(spark, "input")
    write_lines(read_table(spark, data_dir, table_name), path)
    return path


def stringify_arrays(df: DataFrame) -> DataFrame:
    """Convert every array column to a comma-separated string."""
    array_cols = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns({name: comma_joined(name) for name in array_cols})
