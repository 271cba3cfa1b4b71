"""Staging of intermediate tables in the cluster's shared folder.

Staging writes a DataFrame as Parquet and reads it back. This truncates its lineage, protects it
against executor loss, and makes generated row IDs stable. Statistics are collected during the
write, so that the next plan can be chosen from actual sizes.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cobuy.errors import SharedFolderError
from cobuy.plans.limits import BROADCAST_BYTES, BROADCAST_ROWS
from cobuy.sources.filesystem import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_APPLICATION_FOLDER = f"cobuy-{uuid.uuid4().hex}"

# Per-row hash table overhead, and the estimated size of a variable-length array element.
_ROW_OVERHEAD_BYTES = 48
_NESTED_VALUE_BYTES = 64

_created_roots: set[str] = set()
_staging_scope: ContextVar[list[Location] | None] = ContextVar(
    "staging_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if not context.master.startswith("local"):
        raise SharedFolderError(
            f"set {SHARED_FOLDER_SETTING} to a folder on shared storage"
        )
    temp_folder = tempfile.mkdtemp(prefix="cobuy-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    context.setCheckpointDir(temp_folder)
    return context.getCheckpointDir()


def get_application_folder(spark: SparkSession) -> Location:
    """Return this application's temporary subfolder of the shared folder, deleted on exit."""
    root = Location(spark, get_shared_folder(spark)) / _APPLICATION_FOLDER
    if root.path not in _created_roots:
        root.create_temporary_folder()
        _created_roots.add(root.path)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the application's folder."""
    location = get_application_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"
    if (scope := _staging_scope.get()) is not None:
        scope.append(location)
    return location.path


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete everything staged inside the block on exit, so long-running jobs don't leak files."""
    staged_locations: list[Location] = []
    token = _staging_scope.set(staged_locations)
    try:
        yield
    finally:
        _staging_scope.reset(token)
        for location in staged_locations:
            location.remove()


@dataclass(frozen=True)
class StagedFrame:
    """A materialized DataFrame with the row count and metrics collected while writing it."""

    frame: DataFrame
    rows: int
    metrics: dict[str, Any]
    _location: Location
    _bytes: int
    _column_bytes: dict[str, int]

    @property
    def fits_broadcast(self) -> bool:
        """Whether row count, memory size and file size fit the session's broadcast limits."""
        spark = self.frame.sparkSession
        max_bytes = BROADCAST_BYTES.get(spark)
        return (
            self.rows <= BROADCAST_ROWS.get(spark)
            and self._bytes + self.rows * _ROW_OVERHEAD_BYTES <= max_bytes
            and self._location.size() <= max_bytes
        )

    def select(self, *expressions: str, rows: int | None = None) -> StagedFrame:
        """Project SQL expressions. If they add rows, pass the new row count as ``rows``."""
        projected_df = self.frame.selectExpr(*expressions)
        rows = self.rows if rows is None else rows
        return replace(self, frame=projected_df, rows=rows, _column_bytes={})

    def keep(self, *columns: str) -> StagedFrame:
        """Return the staged table with only the given columns."""
        return self.drop(*(name for name in self.frame.columns if name not in columns))

    def drop(self, *columns: str) -> StagedFrame:
        """Drop the given columns and exclude them from the size estimate."""
        remaining_sizes = {
            name: size
            for name, size in self._column_bytes.items()
            if name not in columns
        }
        total_bytes = sum(remaining_sizes.values()) if remaining_sizes else self._bytes
        return replace(
            self,
            frame=self.frame.drop(*columns),
            _bytes=total_bytes,
            _column_bytes=remaining_sizes,
        )

    def release(self) -> None:
        """Delete the staged files early. No plan that reads ``frame`` may run afterwards."""
        self._location.remove()


def stage(frame: DataFrame, **metrics: Column) -> StagedFrame:
    """Write ``frame`` to the shared folder, computing aggregate ``metrics`` in the same pass."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "stage")
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    for i, field in enumerate(frame.schema):
        size_sql = _memory_size_sql("", StructType([field]))
        metric_exprs.append(expr(f"ifnull(sum({size_sql}), 0) AS _bytes_{i}"))
    (
        frame.observe(observation, expr("count(*) AS rows"), *metric_exprs)
        .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .parquet(path)
    )
    observed_metrics = observation.get
    staged_df = spark.read.schema(frame.schema).parquet(path)
    row_count = observed_metrics.pop("rows")
    column_bytes = {
        name: observed_metrics.pop(f"_bytes_{i}")
        for i, name in enumerate(frame.columns)
    }
    return StagedFrame(
        staged_df,
        row_count,
        observed_metrics,
        Location(spark, path),
        sum(column_bytes.values()),
        column_bytes,
    )


def max_broadcast_rows(spark: SparkSession, numbers: int) -> int:
    """Return the session's broadcast row limit for a table with ``numbers`` numeric columns."""
    max_rows_by_size = BROADCAST_BYTES.get(spark) // (8 * numbers + _ROW_OVERHEAD_BYTES)
    return min(BROADCAST_ROWS.get(spark), max_rows_by_size)


def _memory_size_sql(value: str, kind: DataType) -> str:
    """Build SQL estimating uncompressed size in bytes. An empty ``value`` means the whole row."""
    if isinstance(kind, StructType):
        field_paths = (
            f"{value}.`{name.replace('`', '``')}`".lstrip(".") for name in kind.names
        )
        return " + ".join(
            [
                "0L",
                *map(_memory_size_sql, field_paths, (field.dataType for field in kind)),
            ]
        )
    if isinstance(kind, ArrayType):
        return f"16 + {_estimate_element_bytes(kind.elementType)}L * greatest(size({value}), 0)"
    if isinstance(kind, StringType | BinaryType):
        return f"8 + ifnull(octet_length({value}), 0)"
    return "8"


def _estimate_element_bytes(kind: DataType) -> int:
    if isinstance(kind, StructType):
        return 16 + sum(_estimate_element_bytes(field.dataType) for field in kind)
    return (
        _NESTED_VALUE_BYTES
        if isinstance(kind, ArrayType | StringType | BinaryType)
        else 8
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Stage a DataFrame for reuse by multiple downstream plans."""
    return stage(frame).frame


def stage_with_ids(frame: DataFrame, id_column: str, **metrics: Column) -> StagedFrame:
    """Stage a DataFrame with a unique ID per row. Writing it makes the IDs stable."""
    return stage(frame.withColumn(id_column, monotonically_increasing_id()), **metrics)
