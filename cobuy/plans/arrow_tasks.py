"""Helpers for running this library's NumPy code inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from itertools import chain
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.types import StructType

from cobuy.plans.staging import get_application_folder

Batches = Iterator[pa.RecordBatch]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library as a zip file so executors can import it without installing it."""
    context = spark.sparkContext
    if context in _contexts_with_library:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        folders = [("cobuy", resources.files("cobuy"))]
        for prefix, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    archive_file = get_application_folder(spark) / f"cobuy-{context.applicationId}.zip"
    archive_file.write_bytes(buffer.getvalue())
    context.addPyFile(archive_file.path)
    _contexts_with_library.add(context)


def map_batches(
    frame: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, ensuring executors can import this library."""
    ship_library(frame.sparkSession)
    return frame.mapInArrow(func, schema)


def map_with_lookup(
    frame: DataFrame,
    lookup: DataFrame,
    num_tasks: int,
    func: Callable[[pa.Table, Batches], Batches],
    schema: StructType | str,
    sort_col: str | None = None,
) -> DataFrame:
    """Co-partition both DataFrames by ``_task``, a partition ID below ``num_tasks``, and apply ``func``.

    ``func`` receives its entire ``lookup`` partition as a table, and its ``frame`` partition in
    batches, sorted by ``sort_col``.
    """

    def pack_struct(source: DataFrame, name: str) -> DataFrame:
        fields = struct(*source.drop("_task").columns)
        return source.select(col("_task").cast("int"), fields.alias(name))

    def unpack_struct(batch: pa.RecordBatch, name: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(batch[name].drop_null())

    def process_partition(batches: Batches) -> Batches:
        lookup_batches = []
        for batch in batches:
            lookup_batches.append(unpack_struct(batch, "lookup"))
            if batch["lookup"].null_count:
                row_batches = (
                    unpack_struct(packed, "row") for packed in chain([batch], batches)
                )
                yield from func(pa.Table.from_batches(lookup_batches), row_batches)

    partitioned = (
        pack_struct(lookup, "lookup")
        .unionByName(pack_struct(frame, "row"), allowMissingColumns=True)
        .repartitionById(num_tasks, "_task")
        .sortWithinPartitions(
            isnull("lookup"), *([f"row.{sort_col}"] if sort_col else [])
        )
    )
    return map_batches(partitioned.drop("_task"), process_partition, schema)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(pc.list_value_length(lists))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start.nonzero()[0]


def assign_run_ids(starts: np.ndarray, length: int) -> np.ndarray:
    """Return the run ID for each of ``length`` positions."""
    return np.repeat(np.arange(len(starts)), np.diff(starts, append=length))


def spans(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range IDs and the positions they cover."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts + lengths - np.cumsum(lengths))[range_ids],
    )
