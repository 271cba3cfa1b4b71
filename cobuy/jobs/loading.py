"""Jobs that convert between text files and typed tables.

Each job writes its result and a ``quarantine`` table under its output directory, so every input
line is accounted for. It fails if the output directory exists, unless ``overwrite`` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cobuy.plans.staging import materialize, stage
from cobuy.sources import basket_files, level_files, purchase_log
from cobuy.sources.filesystem import check_output_path, get_save_mode
from cobuy.sources.lines import fail_on_rejects, read_lines


def load_purchase_files(
    spark: SparkSession,
    log: str,
    output: str,
    *,
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Load purchase export files into the ``purchases`` table and return each line's status."""
    check_output_path(spark, output, overwrite)
    lines = materialize(purchase_log.classify_purchase_lines(read_lines(spark, log)))
    if strict:
        fail_on_rejects(lines, purchase_log.PURCHASE_REJECT_STATUSES)
    _write_table(
        purchase_log.get_accepted_purchases(lines), f"{output}/purchases", overwrite
    )
    _write_table(
        purchase_log.get_rejected_purchases(lines), f"{output}/quarantine", overwrite
    )
    return lines


def load_basket_files(
    spark: SparkSession,
    baskets: str,
    output: str,
    *,
    has_id: bool = True,
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Load basket files into the ``baskets`` table and return each line's status."""
    check_output_path(spark, output, overwrite)
    raw_lines = read_lines(spark, baskets)
    lines = materialize(basket_files.classify_basket_lines(raw_lines, has_id=has_id))
    if strict:
        fail_on_rejects(lines, basket_files.BASKET_REJECT_STATUSES)
    _write_table(
        basket_files.get_accepted_baskets(lines), f"{output}/baskets", overwrite
    )
    _write_table(
        basket_files.get_rejected_baskets(lines), f"{output}/quarantine", overwrite
    )
    return lines


def export_baskets(
    baskets: DataFrame, output: str, *, has_id: bool = True, overwrite: bool = False
) -> DataFrame:
    """Write typed baskets as text files under ``baskets``, then read back and return the lines.

    If ``has_id`` is set, rows whose ``basket_id`` would not round-trip are quarantined.
    """
    spark = baskets.sparkSession
    check_output_path(spark, output, overwrite)
    is_writable = basket_files.is_writable_id(col("basket_id")) if has_id else lit(True)
    basket_files.write_baskets(
        baskets.filter(is_writable),
        f"{output}/baskets",
        id_column="basket_id" if has_id else None,
        overwrite=overwrite,
    )
    _write_table(baskets.filter(~is_writable), f"{output}/quarantine", overwrite)
    return read_lines(spark, f"{output}/baskets")


def import_run(
    spark: SparkSession, run: str, output: str, *, overwrite: bool = False
) -> DataFrame:
    """Import a run's K and C directories into the ``sets`` table, with clean copies in ``levels``.

    Returns the table, which is partitioned by ``k`` and deduplicated by ``kind`` and ``itemset``.
    Each row has the maximum saved ``support`` and the number of source rows in ``copies``.
    """
    check_output_path(spark, output, overwrite)
    levels = level_files.list_saved_levels(spark, run)
    lines = stage(level_files.read_run_lines(spark, run))
    itemsets = (
        lines.frame.filter("itemset IS NOT NULL")
        .groupBy("kind", "k", "itemset")
        .agg(F.max("support").alias("support"), count("*").alias("copies"))
    )
    itemsets.write.mode(get_save_mode(overwrite)).partitionBy("k").parquet(
        f"{output}/sets"
    )
    invalid_lines = lines.frame.filter("itemset IS NULL").drop("itemset", "support")
    _write_table(invalid_lines, f"{output}/quarantine", overwrite)
    lines.release()
    table = (
        spark.read.schema(itemsets.schema)
        .parquet(f"{output}/sets")
        .select(*itemsets.columns)
    )
    _export_levels(table, levels, f"{output}/levels", overwrite)
    return table


def _export_levels(
    itemsets: DataFrame, levels: list[level_files.Level], run: str, overwrite: bool
) -> None:
    for level in levels:
        is_frequent = level.kind == level_files.FREQUENT
        write = (
            level_files.write_itemsets if is_frequent else level_files.write_candidates
        )
        level_itemsets = itemsets.filter(f"kind = '{level.kind}' AND k = {level.size}")
        write(level_itemsets, level.path(run), overwrite=overwrite)
    level_files.clear_stale_levels(itemsets.sparkSession, run, levels)


def _write_table(df: DataFrame, path: str, overwrite: bool) -> None:
    df.write.mode(get_save_mode(overwrite)).parquet(path)
