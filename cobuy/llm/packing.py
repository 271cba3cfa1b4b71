"""Best-fit packing of tokenized documents into sequences, using hierarchical residual packing.

Groups of bounded size are packed independently with best-fit decreasing. Nearly full bins are
final. Underfull bins become the items of the next level, which recursively repacks the residuals
of many groups together. Packing uses only lengths, so it does not shuffle the tokens themselves.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from cobuy.errors import require_at_least
from cobuy.llm.arrays import to_binary_array, concat_ranges
from cobuy.llm.columns import unique_column_name
from cobuy.llm.tokens import text_encoder
from cobuy.llm.workers import text_chunks
from cobuy.plans.arrow_tasks import Batches, map_batches, ship_library
from cobuy.plans.joins import join_lookup
from cobuy.plans.staging import StagedFrame, stage, stage_with_ids

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize ``text``, append ``eos_id`` and split only documents that exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Null or empty text yields only the EOS id. Each row is a
    separate document, even with a null or duplicate id. Other columns are ignored.
    """
    require_at_least(1, capacity=capacity)

    def tokenize_and_split(batches: Batches) -> Batches:
        for chunk in text_chunks(batches):
            ids, doc_offsets = text_encoder(tokenizer_file).encode(
                chunk.column(0), eos_id
            )
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_offsets = np.append(
                doc_offsets[doc_idx] + piece_idx * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk.column(1).take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(ids, piece_offsets),
                }
            )

    return map_batches(
        docs.select("text", col("doc_id").cast("long")),
        tokenize_and_split,
        _PIECE_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    *,
    min_fill: float = 0.995,
    group_items: int = 65_536,
) -> DataFrame:
    """Pack pieces into sequences by ``length``, adding ``sequence_id`` and ``offset`` columns.

    Pieces in a sequence are contiguous from offset 0. A bin is final once it reaches ``min_fill``
    of the capacity, and each task packs about ``group_items`` items at a time. Duplicate rows are
    separate items, and ties are broken by input order. Existing ``sequence_id`` and ``offset``
    columns are overwritten; other columns pass through. Raises ``ValueError`` if any length is null
    or not between 1 and ``capacity``.
    """
    require_at_least(1, capacity=capacity, group_items=group_items)
    item_col = unique_column_name(pieces, "_item")
    is_valid = coalesce(col("length").between(1, capacity), lit(False))
    staged = stage_with_ids(
        pieces.drop("sequence_id", "offset"), item_col, misfits=count_if(~is_valid)
    )
    if staged.metrics["misfits"]:
        raise ValueError(
            f"{staged.metrics['misfits']} lengths are not between 1 and {capacity}"
        )
    items = staged.frame.select(col(item_col).alias("item"), col("length").cast("long"))
    assignments = _pack_level(
        items, staged.rows, capacity, math.ceil(min_fill * capacity), group_items
    )
    assignments = assignments.select(
        f"item AS {item_col}", "bin AS sequence_id", "offset"
    )
    return join_lookup(staged.frame, assignments, item_col).drop(item_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin with enough remaining capacity.

    Returns each item's bin id (the index of the bin's first item) and its offset within the bin.
    """
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    bins, offsets = [], []
    for index, length in enumerate(lengths):
        best_idx = bisect_left(free_sizes, length)
        if best_idx == len(free_sizes):
            bin_id, free_size = index, capacity
        else:
            free_size = free_sizes[best_idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_idx]
        bins.append(bin_id)
        offsets.append(capacity - free_size)
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
    return bins, offsets


def _pack_level(
    items: DataFrame,
    num_items: int,
    capacity: int,
    fill_threshold: int,
    group_items: int,
    level: int = 0,
) -> StagedFrame:
    """Return the final ``bin`` and ``offset`` per ``item``, repacking underfull bins recursively."""
    num_groups = max(1, math.ceil(num_items / group_items))
    is_first_in_bin = col("item") == col("bin")
    is_underfull = is_first_in_bin & (col("fill") < fill_threshold)
    assignments = stage(
        _pack_groups(items, num_groups, capacity, level),
        bins=count_if(is_first_in_bin),
        underfull=count_if(is_underfull),
        emptiest=F.min("fill"),
    )
    num_underfull = assignments.metrics["underfull"]
    stalled = assignments.metrics["bins"] == num_items
    if (
        num_groups == 1
        or num_underfull < 2
        or stalled
        or 2 * assignments.metrics["emptiest"] > capacity
    ):
        return assignments
    residuals = assignments.frame.filter(is_underfull).select(
        "item", col("fill").alias("length")
    )
    repacked = _pack_level(
        residuals, num_underfull, capacity, fill_threshold, group_items, level + 1
    )
    parents = repacked.select("item AS bin", "bin AS parent", "offset AS shift")
    return stage(
        join_lookup(assignments.frame, parents, "bin", "left").selectExpr(
            "item",
            "coalesce(parent, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )
    )


def _pack_groups(
    items: DataFrame, num_groups: int, capacity: int, level: int
) -> DataFrame:
    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        lengths = group["length"].to_pylist()
        bins, offsets = best_fit(lengths, capacity)
        bin_fills = np.bincount(bins, lengths).astype(np.int64)
        item_ids = group["item"]
        return pa.table(
            {
                "item": item_ids,
                "bin": item_ids.take(bins),
                "offset": offsets,
                "fill": bin_fills[bins],
            }
        )

    ship_library(items.sparkSession)
    return (
        items.withColumn("group", pmod(xxhash64("item", lit(level)), lit(num_groups)))
        .groupBy("group")
        .applyInArrow(pack_group, "item long, bin long, offset long, fill long")
    )
