"""Read and write basket files: one ``id,item,item,...`` line per basket, with an optional id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, raise_error, trim, when

from cobuy.functions.itemsets import sort_non_null_items
from cobuy.functions.parsing import (
    all_parsed,
    prevent_inlining,
    first_field,
    parse_integer_fields,
)
from cobuy.sources.lines import OK, fail_on_rejects, read_lines, write_lines

BASKET_REJECT_STATUSES = ("bad_item",)


def classify_basket_lines(lines: DataFrame, *, has_id: bool = True) -> DataFrame:
    """Add a ``status`` column, and parse ``basket_id`` and ``items`` for ``ok`` lines.

    Empty fields are skipped, so the id is the first non-empty field. Item order and duplicates
    are preserved. Each line is a separate basket, even if it shares an id with another line.
    """
    line = col("line")
    basket_id = first_field(line) if has_id else lit(None).cast("string")
    status = (
        when(~line.rlike("[^, ]"), "blank")
        .when(all_parsed(col("_items")), OK)
        .otherwise("bad_item")
    )
    is_ok = col("status") == OK
    return (
        lines.withColumn(
            "_items", prevent_inlining(parse_integer_fields(line, skip_first=has_id))
        )
        .withColumn("status", status)
        .select(
            *lines.columns,
            "status",
            when(is_ok, basket_id).alias("basket_id"),
            when(is_ok, col("_items")).alias("items"),
        )
    )


def get_accepted_baskets(classified: DataFrame) -> DataFrame:
    """Return the parsed baskets from the valid classified lines."""
    return classified.filter(col("status") == OK).select("basket_id", "items")


def get_rejected_baskets(classified: DataFrame) -> DataFrame:
    """Return the malformed lines with their ``file_name`` and rejection ``reason``."""
    rejected = classified.filter(col("status").isin(*BASKET_REJECT_STATUSES))
    return rejected.selectExpr("file_name", "line", "status AS reason")


def read_baskets(
    spark: SparkSession, path: str, *, has_id: bool = True, strict: bool = False
) -> DataFrame:
    """Read basket files as ``basket_id, items``.

    Malformed lines raise an error if ``strict`` is set and are dropped otherwise.
    """
    classified = classify_basket_lines(read_lines(spark, path), has_id=has_id)
    if strict:
        fail_on_rejects(classified, BASKET_REJECT_STATUSES)
    return get_accepted_baskets(classified)


def is_writable_id(basket_id: Column) -> Column:
    """Return whether an id can round-trip: it must be non-blank and contain no delimiters."""
    return coalesce((trim(basket_id) != "") & ~basket_id.rlike(r"[,\r\n]"), lit(False))


def write_baskets(
    baskets: DataFrame,
    path: str,
    *,
    id_column: str | None = "basket_id",
    overwrite: bool = False,
) -> None:
    """Write one line per basket, with items sorted in ascending order and duplicates preserved.

    Pass ``id_column=None`` to omit the id. The write fails if an id cannot round-trip.
    """
    fields = [sort_non_null_items("items").cast("array<string>")]
    if id_column:
        basket_id = col(id_column).cast("string")
        error_msg = concat_ws(": ", lit("basket id cannot be written"), basket_id)
        valid_id = when(is_writable_id(basket_id), basket_id).otherwise(
            raise_error(error_msg)
        )
        fields.insert(0, valid_id)
    write_lines(
        baskets.select(concat_ws(",", *fields).alias("line")), path, overwrite=overwrite
    )
