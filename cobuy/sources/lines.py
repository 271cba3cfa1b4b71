"""Read and write text files as rows of ``file_name`` and ``line``.

A directory may contain plain files or *partitioned files*, where each logical file is a
``file_name=<URL-encoded name>`` partition written by multiple tasks. Both layouts read as the same
rows. Each line of a partitioned file is prefixed with a tab, so a leading U+FEFF is not mistaken
for a byte-order mark (BOM). If a file name is too long for a directory name, it is stored before
that tab and its hash is used as the partition value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    when,
)

from cobuy.errors import MalformedLineError
from cobuy.sources.filesystem import Location, check_output_path, get_save_mode

OK = "ok"

_BYTE_ORDER_MARK = "\ufeff"

# Spark escapes the encoded name again, and directory names are limited to 255 bytes.
_MAX_ENCODED_NAME_LENGTH = 128


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the files at ``path``, along with its source file name."""
    return _load(spark, spark.read, path)


def stream_lines(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream the same rows as :func:`read_lines`, up to ``max_files`` files per micro-batch."""
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _load(spark, reader, path)


def _load(spark: SparkSession, reader, path: str) -> DataFrame:
    if Location(spark, path).last_name("file_name=*"):
        schema = "value STRING, file_name STRING"
        line = "substr(value, instr(value, chr(9)) + 1)"
        name = "coalesce(nullif(substring_index(value, chr(9), 1), ''), file_name, '')"
    else:
        schema, line = "value STRING", "value"
        name = "replace(_metadata.file_name, '+', '%2B')"
    raw_lines = reader.schema(schema).text(str(path))
    return raw_lines.selectExpr(f"url_decode({name}) AS file_name", f"{line} AS line")


def write_lines(lines: DataFrame, path: str, *, overwrite: bool = False) -> None:
    """Write the ``line`` column as text files, one per task."""
    check_output_path(lines.sparkSession, path, overwrite)
    _create_text_writer(lines).mode(get_save_mode(overwrite)).text(str(path))


def append_lines(lines: DataFrame, path: str) -> None:
    """Write text files like :func:`write_lines`, but in append mode."""
    _create_text_writer(lines).mode("append").text(str(path))


def _create_text_writer(lines: DataFrame) -> DataFrameWriter:
    """Create a writer that prepends a BOM to files starting with U+FEFF, as readers strip one."""
    line = col("line")
    is_first_row = monotonically_increasing_id() % (1 << 33) == 0
    with_bom = concat(lit(_BYTE_ORDER_MARK), line)
    escaped = when(
        is_first_row & line.startswith(_BYTE_ORDER_MARK), with_bom
    ).otherwise(line)
    return lines.select(escaped).write.option("maxRecordsPerFile", 0)


def restore_files(archive: DataFrame, path: str) -> None:
    """Restore archived ``file_name, line`` rows as text files partitioned by ``file_name``."""
    _write_partitioned_files(archive, path, "file_name")


def restore_folders(archive: DataFrame, path: str) -> None:
    """Restore files like :func:`restore_files`, with one subdirectory per ``folder`` value."""
    _write_partitioned_files(archive, path, "folder", "file_name")
    root = Location(archive.sparkSession, path)
    for name in root.names("folder=*"):
        (root / name).rename_to(root / name.removeprefix("folder="))


def _write_partitioned_files(
    archive: DataFrame, path: str, *partition_cols: str
) -> None:
    # Encode dots as well, to prevent path traversal through archived names.
    encoded_cols = (
        f"replace(url_encode({name}), '.', '%2E') AS {name}" for name in partition_cols
    )
    long_name = when(length("file_name") > _MAX_ENCODED_NAME_LENGTH, col("file_name"))
    lines = archive.selectExpr(*encoded_cols, "line").withColumns(
        {
            "file_name": coalesce(md5(long_name), "file_name"),
            "line": concat_ws("", long_name, lit("\t"), "line"),
        }
    )
    lines.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols).text(
        str(path)
    )


def fail_on_rejects(classified: DataFrame, reject_statuses: Sequence[str]) -> None:
    """Raise an error quoting a sample line if any ``status`` is in ``reject_statuses``."""
    bad_row = classified.filter(col("status").isin(*reject_statuses)).first()
    if bad_row:
        raise MalformedLineError(
            f"{bad_row.status} line in {bad_row.file_name}: {bad_row.line!r}"
        )
