"""Text-file jobs, run on the files archived in the ``*_log`` and ``*_lines`` tables."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cobuy.jobs import levels, loading, runs
from cobuy.operators.audit import audit_itemsets, diff_pairs
from cobuy.plans.staging import new_scratch_path
from cobuy.queries.tables import (
    LEVEL_TABLES,
    stringify_arrays,
    load_saved_itemsets,
    read_table,
    export_text_folder,
)
from cobuy.sources.level_files import CANDIDATE, FREQUENT, Level, is_level_folder
from cobuy.sources.lines import restore_files, restore_folders

MIN_COUNT = 100


def prepare_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert purchase export files to basket files, with one basket per customer and day."""
    log_path = export_text_folder(spark, data_dir, "purchase_log")
    return stringify_arrays(
        runs.prepare_basket_files(spark, log_path, _new_output_path(spark))
    )


def mine_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of up to three items from basket files, writing a folder per level."""
    baskets_path = export_text_folder(spark, data_dir, "basket_lines")
    itemsets = runs.mine_basket_files(
        spark, baskets_path, _new_output_path(spark), 3, MIN_COUNT
    )
    return stringify_arrays(itemsets.drop("reused"))


def mine_by_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets from basket files with a minimum relative support of 0.02%."""
    baskets_path = export_text_folder(spark, data_dir, "basket_lines")
    return stringify_arrays(
        runs.mine_by_share(
            spark, baskets_path, _new_output_path(spark), 3, Fraction("0.0002")
        )
    )


def purchase_log_to_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert purchase export files to basket files, then mine frequent itemsets."""
    log_path = export_text_folder(spark, data_dir, "purchase_log")
    return stringify_arrays(
        runs.mine_purchase_files(spark, log_path, _new_output_path(spark), 3, MIN_COUNT)
    )


def count_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every occurrence of each item in basket files and save the frequent items."""
    baskets_path = export_text_folder(spark, data_dir, "basket_lines")
    items = levels.count_items(spark, baskets_path, _new_output_path(spark), MIN_COUNT)
    return items.selectExpr("itemset[0] AS item", "support")


def count_pairs_of_saved_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs in basket files, restricted to the saved frequent items (level 1)."""
    baskets_path = export_text_folder(spark, data_dir, "basket_lines")
    items_path = _restore_level_folder(spark, data_dir, Level(FREQUENT, 1))
    return stringify_arrays(
        levels.count_pairs(
            spark, baskets_path, items_path, _new_output_path(spark), MIN_COUNT
        ).drop("k")
    )


def generate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and write candidate 3-itemsets from saved frequent pairs."""
    pairs_path = _restore_level_folder(spark, data_dir, Level(FREQUENT, 2))
    return stringify_arrays(
        levels.derive_candidates(spark, pairs_path, _new_output_path(spark), 3).drop(
            "k"
        )
    )


def count_candidate_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count support for saved candidate 3-itemsets in basket files and save the frequent ones."""
    baskets_path = export_text_folder(spark, data_dir, "basket_lines")
    candidates_path = _restore_level_folder(spark, data_dir, Level(CANDIDATE, 3))
    itemsets = levels.count_candidates(
        spark, baskets_path, candidates_path, _new_output_path(spark), 3, MIN_COUNT
    )
    return stringify_arrays(itemsets.drop("k"))


def advance_one_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate candidate 4-itemsets from saved 3-itemsets and count them in basket files."""
    baskets_path = export_text_folder(spark, data_dir, "basket_lines")
    triples_path = _restore_level_folder(spark, data_dir, Level(FREQUENT, 3))
    itemsets = levels.advance_level(
        spark, baskets_path, triples_path, _new_output_path(spark), 4, MIN_COUNT
    )
    return stringify_arrays(itemsets.drop("k"))


def load_purchase_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load purchase export files into a typed table and report each line's parse status."""
    log_path = _restore_archive_files(read_table(spark, data_dir, "purchase_log"))
    return loading.load_purchase_files(spark, log_path, _new_output_path(spark))


def load_basket_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load basket files into a typed table and report each line's parse status."""
    baskets_path = _restore_archive_files(read_table(spark, data_dir, "basket_lines"))
    return stringify_arrays(
        loading.load_basket_files(spark, baskets_path, _new_output_path(spark))
    )


def export_basket_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the checkouts as basket files, then read back and return the lines."""
    checkouts = read_table(spark, data_dir, "checkouts")
    return loading.export_baskets(checkouts, _new_output_path(spark)).select("line")


def import_saved_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import frequent (K) and candidate (C) folders into a deduplicated table and export as text."""
    frequent_lines, candidate_lines = (
        read_table(spark, data_dir, table_name).filter(
            is_level_folder(col("folder"), kind)
        )
        for kind, table_name in LEVEL_TABLES.items()
    )
    run_path = new_scratch_path(spark, "run")
    restore_folders(frequent_lines.unionByName(candidate_lines), run_path)
    return stringify_arrays(
        loading.import_run(spark, run_path, _new_output_path(spark))
    )


def audit_saved_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a saved run for missing subsets, inconsistent supports and conflicting duplicates."""
    return stringify_arrays(
        audit_itemsets(load_saved_itemsets(spark, data_dir, FREQUENT))
    )


def diff_mining_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the checkouts' frequent pairs with those of a saved run."""
    saved_pairs = load_saved_itemsets(spark, data_dir, FREQUENT, 2)
    return stringify_arrays(
        diff_pairs(read_table(spark, data_dir, "checkouts"), saved_pairs, MIN_COUNT)
    )


def _restore_archive_files(archive: DataFrame) -> str:
    path = new_scratch_path(archive.sparkSession, "input")
    restore_files(archive, path)
    return path


def _restore_level_folder(spark: SparkSession, data_dir: str, level: Level) -> str:
    archive = read_table(spark, data_dir, LEVEL_TABLES[level.kind])
    return _restore_archive_files(archive.filter(col("folder") == level.name))


def _new_output_path(spark: SparkSession) -> str:
    return new_scratch_path(spark, "output")
