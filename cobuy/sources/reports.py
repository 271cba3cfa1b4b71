"""Read and write CSV reports with a header, quoted so that any string round-trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cobuy.sources.filesystem import check_output_path, get_save_mode

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report(report: DataFrame, path: str, *, overwrite: bool = False) -> None:
    """Write a DataFrame of scalar columns as CSV files."""
    check_output_path(report.sparkSession, path, overwrite)
    report.write.mode(get_save_mode(overwrite)).options(**_CSV_OPTIONS).csv(str(path))


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a report written by :func:`write_report`."""
    # Use a sentinel nullValue so "" reads as an empty string and only unquoted empties as null.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine="true", nullValue="\0"
    )
    return reader.csv(str(path))
