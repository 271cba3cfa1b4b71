"""Read purchase export files of ``day,customer,article`` lines, ignoring any extra fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, split, trim, when

from cobuy.functions.parsing import prevent_inlining, parse_integer
from cobuy.sources.lines import OK, fail_on_rejects, read_lines

# Header lines are identified by their third field and may appear anywhere in a file.
HEADER_FIELD = "article_id"

PURCHASE_COLUMNS = ("day", "customer", "item")

# Statuses reported as rejects; blank lines and headers are silently skipped.
PURCHASE_REJECT_STATUSES = ("short", "empty_key", "bad_item")


def classify_purchase_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` column, and parse ``day``, ``customer`` and ``item`` for ``ok`` lines.

    Lines are split on commas with no quote handling, and empty fields keep their position. Day and
    customer are opaque strings, so they are neither trimmed nor parsed.
    """
    split_lines = lines.withColumn("_fields", prevent_inlining(split("line", ",", 4)))
    day, customer, article = (get("_fields", position) for position in range(3))
    item = col("_item")
    status = (
        when(trim("line") == "", "blank")
        .when(article.isNull(), "short")
        .when(article == HEADER_FIELD, "header")
        .when((day == "") | (customer == ""), "empty_key")
        .when(item.isNull(), "bad_item")
        .otherwise(OK)
    )
    parsed_cols = [
        when(col("status") == OK, value).alias(name)
        for name, value in zip(PURCHASE_COLUMNS, (day, customer, item))
    ]
    return (
        split_lines.withColumn("_item", prevent_inlining(parse_integer(article)))
        .withColumn("status", status)
        .select(*lines.columns, "status", *parsed_cols)
    )


def get_accepted_purchases(classified: DataFrame) -> DataFrame:
    """Return the parsed purchases from the valid classified lines, one row per unit."""
    return classified.filter(col("status") == OK).select(*PURCHASE_COLUMNS)


def get_rejected_purchases(classified: DataFrame) -> DataFrame:
    """Return the malformed lines with their ``file_name`` and rejection ``reason``."""
    rejected = classified.filter(col("status").isin(*PURCHASE_REJECT_STATUSES))
    return rejected.selectExpr("file_name", "line", "status AS reason")


def read_purchases(
    spark: SparkSession, path: str, *, strict: bool = False
) -> DataFrame:
    """Read export files as ``day, customer, item``.

    Malformed lines raise an error if ``strict`` is set and are dropped otherwise.
    """
    classified = classify_purchase_lines(read_lines(spark, path))
    if strict:
        fail_on_rejects(classified, PURCHASE_REJECT_STATUSES)
    return get_accepted_purchases(classified)
