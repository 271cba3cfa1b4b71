"""Iterative passes over all baskets, with item vectors that change between passes.

Baskets are packed into large blocks once. Each pass shuffles an item's vector once per block that
contains the item, rather than once per basket, and gets back one partial sum per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, count, explode, expr

from cobuy.plans.arrow_tasks import (
    Batches,
    to_list_array,
    flatten_lists,
    map_with_lookup,
)
from cobuy.plans.expansion import estimate_expansion_tasks
from cobuy.plans.joins import join_lookup
from cobuy.plans.limits import PACKED_VALUES_PER_ROW
from cobuy.plans.ranking import with_global_rank
from cobuy.plans.staging import materialize, stage

_ITEMS_PER_CHUNK = 512
_CHUNKS_PER_STEP = 16
_ROWS_PER_BATCH = 10_000

# Baskets keyed by an item are salted across blocks once its load exceeds 1 / _BLOCK_SHARES of a block.
_BLOCK_SHARES = 64


@dataclass(frozen=True)
class BlockContents:
    """A batch of baskets: their ``sizes`` and ``copies``, and one ``vectors`` row per basket item."""

    sizes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray

    def totals(self, item_rows: np.ndarray) -> np.ndarray:
        """Sum item rows by basket. The rows must have the same width as ``vectors``."""
        return np.bincount(self._cells, item_rows.ravel()).reshape(len(self.sizes), -1)

    def per_item(self, basket_rows: np.ndarray) -> np.ndarray:
        """Repeat each basket's row once for each of its items."""
        return np.repeat(basket_rows, self.sizes, axis=0)

    @cached_property
    def _cells(self) -> np.ndarray:
        flat_indices = np.arange(len(self.sizes) * self.vectors.shape[1])
        return self.per_item(flat_indices.reshape(len(self.sizes), -1)).ravel()


BlockFunction = Callable[[BlockContents], np.ndarray]


class BasketBlocks:
    """Baskets packed into blocks for repeated passes.

    Each input row has a unique ``basket`` ID, a ``copies`` count and distinct ``items``.

    Attributes:
        items: each ``item`` with its ``support``, its ID (``number``) and its ``blocks``. Each pass
            expects these rows with additional columns.
    """

    def __init__(self, baskets: DataFrame) -> None:
        basket_items = baskets.select(
            "basket", "copies", explode("items").alias("item")
        )
        supports = stage(
            basket_items.groupBy("item").agg(
                F.sum("copies").alias("support"), count("*").alias("load")
            ),
            entries=expr("ifnull(sum(load), 1)"),
        )
        num_entries = supports.metrics["entries"]
        self._count = estimate_expansion_tasks(
            baskets.sparkSession, num_entries / PACKED_VALUES_PER_ROW
        )
        ranked = with_global_rank(supports.frame, ["load", "item"], "number")
        indexed_items = stage(ranked.withColumn("number", col("number").cast("int")))

        # Partition baskets by their rarest item so that rare items are replicated to few blocks.
        salt_sql = (
            f"if(load > {num_entries // self._count // _BLOCK_SHARES}, basket, 0)"
        )
        chunks_per_block = math.ceil(num_entries / self._count / _ITEMS_PER_CHUNK)
        self._chunks = materialize(
            join_lookup(
                basket_items, indexed_items.drop("support"), "item", load="load"
            )
            .groupBy("basket", "copies")
            .agg(
                expr("sort_array(collect_list(number)) AS numbers"),
                F.min("load").alias("load"),
            )
            .groupBy(
                expr(
                    f"int(pmod(xxhash64(numbers[0], {salt_sql}), {self._count})) AS _task"
                ),
                expr(f"pmod(hash(basket), {chunks_per_block})"),
            )
            .agg(
                expr(
                    "collect_list(struct(basket, copies, size(numbers) AS n, numbers)) AS b"
                )
            )
            .selectExpr("_task", "b.basket", "b.copies", "b.n", "flatten(b.numbers)")
            .toDF("_task", "baskets", "copies", "sizes", "numbers")
        )
        item_blocks = (
            self._chunks.select("_task", explode("numbers").alias("number"))
            .distinct()
            .groupBy("number")
            .agg(collect_list("_task").alias("blocks"))
        )
        self.items = materialize(
            indexed_items.frame.drop("load").join(item_blocks.hint("merge"), "number")
        )

    def sum_per_item(
        self, items: DataFrame, vector: Column, width: int, func: BlockFunction
    ) -> DataFrame:
        """Add ``sums``: the ``width`` values ``func`` returns per item, summed over all baskets."""

        def compute_partial_sums(lookup: pa.Table, batches: Batches) -> Batches:
            sums = np.zeros((len(lookup), width))
            for _, lookup_indices, contents in _steps(lookup, batches):
                flat_indices = lookup_indices[:, None] * width + np.arange(width)
                np.add.at(
                    sums.reshape(-1), flat_indices.ravel(), func(contents).ravel()
                )
            result = pa.table({"number": lookup["number"], "sums": to_list_array(sums)})
            yield from result.to_batches(_ROWS_PER_BATCH)

        chunks = self._chunks.drop("baskets")
        partials = self._visit(
            chunks,
            items,
            vector,
            compute_partial_sums,
            "number int, sums array<double>",
        )
        totals = array(*(F.sum(col("sums")[i]) for i in range(width))).alias("sums")
        return items.join(
            partials.groupBy("number").agg(totals).hint("merge"), "number"
        )

    def per_basket(
        self, items: DataFrame, vector: Column, func: BlockFunction
    ) -> DataFrame:
        """Return each non-empty ``basket`` with the ``values`` that ``func`` computes for it."""

        def compute_values(lookup: pa.Table, batches: Batches) -> Batches:
            for chunks, _, contents in _steps(lookup, batches):
                values = to_list_array(func(contents))
                yield pa.record_batch(
                    {"basket": chunks["baskets"].flatten(), "values": values}
                )

        return self._visit(
            self._chunks,
            items,
            vector,
            compute_values,
            "basket long, values array<double>",
        )

    def _visit(
        self,
        chunks: DataFrame,
        items: DataFrame,
        vector: Column,
        partition_func: Callable[[pa.Table, Batches], Batches],
        schema: str,
    ) -> DataFrame:
        lookup = items.select(
            explode("blocks").alias("_task"), "number", vector.alias("vector")
        )
        return map_with_lookup(chunks, lookup, self._count, partition_func, schema)


def _steps(
    lookup: pa.Table, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, BlockContents]]:
    """Yield small batches of chunks with their items' row indices in ``lookup`` and their contents."""
    lookup_ids = lookup["number"].to_numpy()
    sort_order = np.argsort(lookup_ids)
    sorted_ids = lookup_ids[sort_order]
    vectors = flatten_lists(lookup["vector"])[0].reshape(len(lookup), -1)
    for batch in batches:
        for start in range(0, len(batch), _CHUNKS_PER_STEP):
            chunks = batch.slice(start, _CHUNKS_PER_STEP)
            sizes, copies, item_ids = (
                flatten_lists(chunks[c])[0] for c in ("sizes", "copies", "numbers")
            )
            lookup_indices = sort_order[np.searchsorted(sorted_ids, item_ids)]
            yield chunks, lookup_indices, BlockContents(
                sizes, copies, vectors[lookup_indices]
            )
