"""Size-balanced sharding using a fixed number of virtual slots.

Each record's key hashes to a stable virtual slot. A small versioned map assigns slots to shards,
so rebalancing or adding shards only updates the map and moves the reassigned slots. Records are
processed entirely by Spark built-in functions; only per-slot totals are collected to the driver.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from cobuy.errors import RunMismatchError, require_at_least
from cobuy.llm.columns import quoted, unique_column_name
from cobuy.plans.joins import join_lookup
from cobuy.plans.ranking import with_global_rank
from cobuy.plans.staging import stage, stage_with_ids
from cobuy.sources.filesystem import Location

# A slot above this multiple of the mean row count indicates a hot key rather than hash variance.
_HOT_SLOT_FACTOR = 16


@dataclass(frozen=True)
class SlotMap:
    """Maps each slot to ``shards[slot]``. Rows in hot (``crowded``) slots spread over all slots."""

    version: int
    key: list[str]
    n_shards: int
    shards: list[int]
    crowded: list[int]

    def moved_since(self, previous: SlotMap) -> list[int]:
        """Return the slots reassigned since ``previous``, whose records must be rewritten."""
        return [
            slot
            for slot, shard in enumerate(self.shards)
            if shard != previous.shards[slot]
        ]


class SlotMapStore:
    """Stores each version of a slot map as an immutable JSON file in a folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Location(spark, folder)

    def latest(self) -> SlotMap | None:
        latest_name = self._folder.last_name("v[0-9]*")
        return self.read(int(latest_name[1:])) if latest_name else None

    def read(self, version: int) -> SlotMap:
        return SlotMap(**json.loads(self._location(version).read_text()))

    def add(self, slot_map: SlotMap) -> None:
        self._location(slot_map.version).publish_text(json.dumps(asdict(slot_map)))

    def _location(self, version: int) -> Location:
        return self._folder / f"v{version:08d}"


def rebalance(
    df: DataFrame,
    store: SlotMapStore,
    n_shards: int,
    *,
    key: Sequence[str] = ("doc_id",),
    size: str = "size",
    n_slots: int = 4096,
    tolerance: float = 0.01,
) -> SlotMap:
    """Compute the bytes per slot, then store and return the next version of the slot map.

    The first version greedily assigns slots, largest first, to the least-loaded shard. Later
    versions only move slots from shards that were removed or exceed the mean load by more than
    ``tolerance``. Null sizes count as 0. For empty input, slots are distributed evenly.
    """
    require_at_least(1, n_shards=n_shards)
    require_at_least(n_shards, n_slots=n_slots)
    previous = store.latest()
    if previous and (previous.key, len(previous.shards)) != (list(key), n_slots):
        raise RunMismatchError("the stored map has another key or number of slots")
    totals = df.groupBy(_hash_slot(key, n_slots)).agg(count("*"), F.sum(quoted(size)))
    totals = totals.collect()
    mean_rows = max(1, sum(n_rows for _, n_rows, _ in totals) / n_slots)
    hot_slots = {
        slot for slot, n_rows, _ in totals if n_rows > _HOT_SLOT_FACTOR * mean_rows
    }
    loads = [
        sum(load or 0 for slot, _, load in totals if slot in hot_slots) / n_slots
    ] * n_slots
    for slot, _, load in totals:
        loads[slot] += 0 if slot in hot_slots else load or 0
    shards = _assign_slots_to_shards(
        loads, previous.shards if previous else [], n_shards, tolerance
    )
    version = previous.version + 1 if previous else 1
    slot_map = SlotMap(version, list(key), n_shards, shards, sorted(hot_slots))
    store.add(slot_map)
    return slot_map


def assign_shards(df: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or replace the ``virtual_slot`` and ``shard`` columns without a shuffle.

    Rows with the same key, including null keys, go to the same shard unless their slot is hot.
    """
    n_slots = len(slot_map.shards)
    slot = _hash_slot(slot_map.key, n_slots)
    id_col = unique_column_name(df, "_row")
    if slot_map.crowded:
        df = stage_with_ids(df, id_col).frame
        slot = when(
            slot.isin(slot_map.crowded), _hash_slot([id_col], n_slots)
        ).otherwise(slot)
    shards = from_json(lit(json.dumps(slot_map.shards)), "array<int>")
    return df.withColumns({"virtual_slot": slot, "shard": shards[slot]}).drop(id_col)


def number_within_shards(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with consecutive, zero-based row numbers within each shard.

    The sort is range-partitioned, so no single task has to process a whole shard. Ties keep their
    input order.
    """
    columns = df.drop(output_col).columns
    staged = stage_with_ids(
        df.select(struct(*map(quoted, columns)).alias("record")), "row"
    )
    sort_keys = [col("record")[column] for column in ("shard", *order_by)]
    ranked_df = with_global_rank(staged.frame, [*sort_keys, "row"], "rank").withColumn(
        "shard", sort_keys[0]
    )
    shard_offsets = stage(ranked_df.groupBy("shard").agg(F.min("rank").alias("first")))
    row_number = col("rank") - col("first")
    return join_lookup(ranked_df, shard_offsets, "shard").select(
        "record.*", row_number.alias(output_col)
    )


def write_shards(df: DataFrame, folder: str) -> None:
    """Write Parquet partitioned by shard, splitting large shards across tasks."""
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)


def _hash_slot(key: Sequence[str], n_slots: int) -> Column:
    return pmod(xxhash64(*map(quoted, key)), lit(n_slots)).cast("int")


def _assign_slots_to_shards(
    loads: list[float], previous_shards: list[int], n_shards: int, tolerance: float
) -> list[int]:
    slots_by_load_desc = sorted(range(len(loads)), key=lambda slot: -loads[slot])
    slot_to_shard = {
        slot: shard for slot, shard in enumerate(previous_shards) if shard < n_shards
    }
    mean_load = sum(loads) / n_shards
    excess_loads = [
        load - mean_load if load > mean_load * (1 + tolerance) else 0
        for load, _, _ in _shard_loads(slot_to_shard, loads, n_shards)
    ]
    for slot in slots_by_load_desc:
        if (
            slot in slot_to_shard
            and 0 < loads[slot] <= excess_loads[slot_to_shard[slot]]
        ):
            excess_loads[slot_to_shard.pop(slot)] -= loads[slot]

    shard_heap = sorted(_shard_loads(slot_to_shard, loads, n_shards))
    for slot in slots_by_load_desc:
        if slot not in slot_to_shard:
            load, slot_count, slot_to_shard[slot] = shard_heap[0]
            heapq.heapreplace(
                shard_heap, (load + loads[slot], slot_count + 1, slot_to_shard[slot])
            )
    return [slot_to_shard[slot] for slot in range(len(loads))]


def _shard_loads(
    slot_to_shard: dict[int, int], loads: list[float], n_shards: int
) -> list[tuple[float, int, int]]:
    """Return (total bytes, slot count, shard id) for each shard."""
    loads_by_shard: list[list[float]] = [[] for _ in range(n_shards)]
    for slot, shard in slot_to_shard.items():
        loads_by_shard[shard].append(loads[slot])
    return [
        (sum(slot_loads), len(slot_loads), shard)
        for shard, slot_loads in enumerate(loads_by_shard)
    ]
