"""Pack token ids into fixed-length training sequences stored as Arrow IPC stream files.

A dataset is a folder containing ``data/*.arrows`` and a Parquet ``manifest`` that lists the files
in order. Documents are concatenated in ascending ``doc_id`` order. Each row is one sequence:

* ``input_ids``: a fixed-size list of 16-bit token ids, or 32-bit for larger vocabularies;
* ``attention_mask``: a fixed-size list of booleans, false only for padding in a file's last row;
* ``doc_ids`` and ``doc_starts``: the ids and offsets of the documents that start in this row.

Each task attempt writes to unique file names, and only files in the manifest belong to the dataset.
Spark commits the manifest, so a lost executor can at worst leave an orphan file.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from cobuy.errors import require_at_least
from cobuy.llm.arrays import to_list_array
from cobuy.llm.tokens import text_encoder
from cobuy.llm.workers import task_count, text_chunks
from cobuy.plans.arrow_tasks import Batches, map_batches
from cobuy.plans.staging import materialize
from cobuy.sources.filesystem import Location, check_output_path

_FILE_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "number": pa.int32(),
        "file": pa.string(),
        "n_sequences": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_DIGEST_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "start", "n_tokens", "ids_crc32"), pa.int64())
)
_READ_TOKENS_PER_TASK = 1 << 27
_DIGESTS_PER_BATCH = 10_000


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    sequence_length: int = 2048,
    batch_sequences: int = 512,
    file_tokens: int = 1 << 27,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, write the dataset and return its manifest.

    Null or empty text produces only ``end_id``. Null ids sort first, and rows with the same id are
    ordered by text hash; duplicates are kept. Empty input produces an empty manifest. Other columns
    are ignored. ``folder`` must not exist and must be on a filesystem PyArrow can access. A file
    rolls over after the document that brings it to ``file_tokens`` tokens.
    """
    require_at_least(
        1,
        sequence_length=sequence_length,
        batch_sequences=batch_sequences,
        file_tokens=file_tokens,
    )
    spark = docs.sparkSession
    check_output_path(spark, folder, overwrite=False)
    root = Location(spark, folder).uri()

    def write_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        numbered_chunks = _assign_file_numbers(
            _encode(batches, tokenizer_file, end_id), file_tokens
        )
        for file_number, chunks in groupby(numbered_chunks, itemgetter(0)):
            file_name = (
                f"data/{partition_id:06d}-{file_number:04d}-{uuid.uuid4().hex}.arrows"
            )
            sequences = _sequence_batches(
                map(itemgetter(1), chunks), sequence_length, batch_sequences
            )
            counts = _write_file(f"{root}/{file_name}", next(sequences), sequences)
            entry = dict(
                zip(_FILE_SCHEMA.names, (partition_id, file_number, file_name, *counts))
            )
            yield pa.RecordBatch.from_pylist([entry], _FILE_SCHEMA)

    # Salt the sort key with the input partition id to avoid skew from identical rows, whose
    # relative order does not matter.
    sorted_df = docs.select(
        "text", col("doc_id").cast("long"), spark_partition_id().alias("origin")
    ).orderBy("doc_id", xxhash64("text"), "origin")
    files_df = materialize(
        map_batches(
            sorted_df.drop("origin"), write_partition, from_arrow_schema(_FILE_SCHEMA)
        )
    )
    preceding_files = Window.orderBy("part", "number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    files_df.select(
        "file",
        coalesce(F.sum("n_sequences").over(preceding_files), lit(0)).alias(
            "first_sequence"
        ),
        "n_sequences",
        coalesce(F.sum("n_tokens").over(preceding_files), lit(0)).alias("first_token"),
        "n_tokens",
    ).write.parquet(f"{root}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file, with its sequence and token offsets and counts."""
    return spark.read.parquet(f"{folder}/manifest")


def read_document_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` for each document in a dataset.

    ``start`` is the document's global token offset. The checksum is computed over little-endian
    uint32 token ids, regardless of their stored width.
    """
    root = Location(spark, folder).uri()

    def read_partition(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            digests = _iter_digests(f"{root}/{entry['file']}", entry["first_token"])
            while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
                yield pa.record_batch(list(zip(*rows)), schema=_DIGEST_SCHEMA)

    manifest_df = read_manifest(spark, folder)
    n_tokens = manifest_df.agg(F.sum("n_tokens")).first()[0] or 0
    n_tasks = task_count(spark, n_tokens, _READ_TOKENS_PER_TASK)
    return map_batches(
        manifest_df.repartition(n_tasks),
        read_partition,
        from_arrow_schema(_DIGEST_SCHEMA),
    )


class TokenFile:
    """Memory-mapped, zero-copy random access to the sequences in a local file."""

    def __init__(self, path: str | os.PathLike) -> None:
        self._table = pa.ipc.open_stream(pa.memory_map(os.fspath(path))).read_all()

    def __len__(self) -> int:
        return self._table.num_rows

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views of the memory-mapped file."""
        ids, mask = (
            self._table[name][index].values for name in ("input_ids", "attention_mask")
        )
        return ids.to_numpy(zero_copy_only=True), mask


def iter_documents(uri: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield the ``doc_id`` and token ids of each document in a file, reading batch by batch."""
    filesystem, path = _resolve(uri)
    doc_id, parts = None, []
    with filesystem.open_input_stream(path) as stream:
        for batch in pa.ipc.open_stream(stream):
            n_tokens = batch["attention_mask"].flatten().true_count
            ids = batch["input_ids"].flatten().to_numpy()[:n_tokens]
            rows = batch["doc_starts"].value_parent_indices().to_numpy()
            offsets = batch["doc_starts"].flatten().to_numpy()
            continuation, *new_docs = np.split(
                ids, rows * batch["input_ids"].type.list_size + offsets
            )
            if len(continuation):
                parts.append(continuation)
            for next_id, part in zip(batch["doc_ids"].flatten().to_pylist(), new_docs):
                if parts:
                    yield doc_id, np.concatenate(parts)
                doc_id, parts = next_id, [part]
    yield doc_id, np.concatenate(parts)


class _TokenChunk(NamedTuple):
    """Contiguous token ids, with the offsets and ids of the documents that start within them."""

    ids: np.ndarray
    starts: np.ndarray
    doc_ids: pa.Array

    def followed_by(self, other: _TokenChunk) -> _TokenChunk:
        return _TokenChunk(
            np.concatenate([self.ids, other.ids]),
            np.concatenate([self.starts, other.starts + len(self.ids)]),
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
        )

    def split(self, size: int) -> tuple[_TokenChunk, _TokenChunk]:
        doc_index = int(np.searchsorted(self.starts, size))
        return (
            _TokenChunk(
                self.ids[:size], self.starts[:doc_index], self.doc_ids[:doc_index]
            ),
            _TokenChunk(
                self.ids[size:],
                self.starts[doc_index:] - size,
                self.doc_ids[doc_index:],
            ),
        )

    def as_sequences(self, length: int) -> pa.RecordBatch:
        padding = (0, -len(self.ids) % length)
        ids = np.pad(self.ids, padding)
        mask = np.pad(np.ones(len(self.ids), bool), padding)
        row_offsets = np.searchsorted(self.starts, np.arange(0, len(ids) + 1, length))
        return pa.record_batch(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(ids, length),
                "attention_mask": pa.FixedSizeListArray.from_arrays(mask, length),
                "doc_ids": to_list_array(self.doc_ids, row_offsets),
                "doc_starts": to_list_array(
                    (self.starts % length).astype(np.int32), row_offsets
                ),
            }
        )


def _encode(
    batches: Batches, tokenizer_file: str, end_id: int
) -> Iterator[_TokenChunk]:
    for chunk in text_chunks(batches):
        encoder = text_encoder(tokenizer_file)
        ids, offsets = encoder.encode(chunk.column(0), end_id)
        if max(encoder.vocabulary_size - 1, end_id) < 1 << 16:
            ids = ids.astype(np.uint16)
        yield _TokenChunk(ids, offsets[:-1], chunk.column(1))


def _assign_file_numbers(
    chunks: Iterable[_TokenChunk], limit: int
) -> Iterator[tuple[int, _TokenChunk]]:
    """Yield (file number, chunk) pairs, rolling over to a new file after ``limit`` tokens.

    Rollover happens at the next document boundary, so no document spans two files.
    """
    file_number = n_written = 0
    for chunk in chunks:
        while (doc_index := np.searchsorted(chunk.starts, limit - n_written)) < len(
            chunk.starts
        ):
            head, chunk = chunk.split(chunk.starts[doc_index])
            yield file_number, head
            file_number, n_written = file_number + 1, 0
        n_written += len(chunk.ids)
        yield file_number, chunk


def _sequence_batches(
    chunks: Iterable[_TokenChunk], length: int, batch_size: int
) -> Batches:
    """Yield batches of ``batch_size`` sequences. Only the last batch may be smaller or padded."""
    pending = None
    for chunk in chunks:
        pending = chunk if pending is None else pending.followed_by(chunk)
        while len(pending.ids) >= batch_size * length:
            full_batch, pending = pending.split(batch_size * length)
            yield full_batch.as_sequences(length)
    if pending is not None and len(pending.ids):
        yield pending.as_sequences(length)


def _write_file(
    uri: str, first_batch: pa.RecordBatch, remaining: Batches
) -> tuple[int, int]:
    filesystem, path = _resolve(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    n_sequences = n_tokens = 0
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_stream(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], remaining):
            writer.write_batch(batch)
            n_sequences += batch.num_rows
            n_tokens += batch["attention_mask"].flatten().true_count
    return n_sequences, n_tokens


def _iter_digests(uri: str, start: int) -> Iterator[tuple[int | None, int, int, int]]:
    for doc_id, ids in iter_documents(uri):
        yield doc_id, start, len(ids), zlib.crc32(ids.astype("<u4"))
        start += len(ids)


def _resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    scheme = urlparse(uri).scheme
    if scheme == "file":
        return pafs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(
        uri.replace("s3a:", "s3:", 1) if scheme == "s3a" else uri
    )
