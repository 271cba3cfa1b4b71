"""Helpers for running Arrow code on executors in size-bounded chunks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cobuy.llm.columns import quoted
from cobuy.plans.arrow_tasks import Batches, map_batches

# Target chunk size for text processing. A text larger than this gets its own chunk.
CHUNK_BYTES = 2 << 20


def text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches on row boundaries into chunks of about ``max_bytes`` of text.

    The text must be the first column.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(0)).fill_null(0).to_numpy()
        for start, stop in split_ranges_by_size(sizes + 1, max_bytes):
            yield batch.slice(start, stop - start)


def split_ranges_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose sizes sum to at most ``max_size``.

    An element larger than ``max_size`` gets its own range.
    """
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(cumulative_sizes):
        max_offset = cumulative_sizes[start] - sizes[start] + max_size
        stop = max(
            start + 1, int(np.searchsorted(cumulative_sizes, max_offset, "right"))
        )
        yield start, stop
        start = stop


def with_text_columns(
    df: DataFrame,
    text_col: str,
    compute_fn: Callable[[pa.Array], Iterable[pa.Array]],
    added_ddl: str,
    *,
    keep_text: bool = True,
) -> DataFrame:
    """Add the columns declared in ``added_ddl`` by applying ``compute_fn`` to each text chunk.

    Existing columns with the same names are replaced; all others pass through. If ``keep_text`` is
    false, the text column is dropped rather than sent back from the Python workers.
    """
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_df = df.drop(*added_schema.names, *(() if keep_text else (text_col,)))
    schema = StructType(passthrough_df.schema.fields + added_schema.fields)
    input_cols = [
        text_col,
        *(name for name in passthrough_df.columns if name != text_col),
    ]
    passthrough_indices = [input_cols.index(name) for name in passthrough_df.columns]

    def process_batches(batches: Batches) -> Batches:
        for chunk in text_chunks(batches):
            columns = [
                *map(chunk.column, passthrough_indices),
                *compute_fn(chunk.column(0)),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    input_df = df.select(text_col, *map(quoted, input_cols[1:]))
    return map_batches(
        input_df.toDF(*(f"_{i}" for i in range(len(input_cols)))),
        process_batches,
        schema,
    )


def task_count(spark: SparkSession, total_work: float, work_per_task: float) -> int:
    """Return the task count that bounds work per task, and is at least the default parallelism."""
    return max(
        spark.sparkContext.defaultParallelism, int(np.ceil(total_work / work_per_task))
    )


def get_vocabulary_path(filename: str) -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
