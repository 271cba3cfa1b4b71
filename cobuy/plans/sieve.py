"""A Bloom filter stored as a small table, used in place of a lookup too large to broadcast."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64
from pyspark.sql.types import StructType

from cobuy.plans.joins import join_lookup
from cobuy.plans.staging import StagedFrame, max_broadcast_rows, materialize

# Each key sets three bits of one 64-bit cell. At capacity, the false positive rate is about 1 in 6.
_TARGET_KEYS_PER_CELL = 2
_MAX_KEYS_PER_CELL = 16


@dataclass(frozen=True)
class BloomFilter:
    """Finds the rows that may have a match in a lookup table, without shuffling them.

    False positives are possible, but false negatives are not; rows with equal keys always get the
    same result. Falls back to an exact join if the lookup can be broadcast or is too large even
    for a Bloom filter.
    """

    _lookup: StagedFrame
    _keys: StructType
    _load: str | None
    _flags: Sequence[str]
    _cells: DataFrame | None = None
    _size: int = 0

    @classmethod
    def of(
        cls,
        lookup: StagedFrame,
        join_keys: Sequence[str],
        load_column: str | None = None,
        flags: Sequence[str] = (),
    ) -> BloomFilter:
        """Build a filter for ``lookup``.

        If ``flags`` names boolean columns, at least one must be true in each lookup row.
        """
        load_columns = [load_column] if load_column else []
        lookup = lookup.keep(*join_keys, *load_columns, *flags)
        key_schema = lookup.frame.select(*join_keys).schema
        bitmask_conditions = {
            f"_bits_{i}": flag for i, flag in enumerate(flags or ["true"])
        }
        max_cells = max_broadcast_rows(
            lookup.frame.sparkSession, 1 + len(load_columns) + len(bitmask_conditions)
        )
        if (
            lookup.fits_broadcast
            or not 0 < lookup.rows <= max_cells * _MAX_KEYS_PER_CELL
        ):
            return cls(lookup, key_schema, load_column, flags)
        num_cells = min(max_cells, math.ceil(lookup.rows / _TARGET_KEYS_PER_CELL))
        cells = (
            _with_hash_bits(lookup.frame, key_schema, num_cells)
            .groupBy("_cell")
            .agg(
                *(
                    expr(f"bit_or(if({condition}, _bits, 0L)) AS {name}")
                    for name, condition in bitmask_conditions.items()
                ),
                *(F.max(name).alias(name) for name in load_columns),
            )
        )
        return cls(
            lookup, key_schema, load_column, flags, materialize(cells), num_cells
        )

    @staticmethod
    def works_in_place(lookup: StagedFrame) -> bool:
        """Return whether a filter on the lookup's keys alone avoids shuffling the fact table."""
        max_cells = max_broadcast_rows(lookup.frame.sparkSession, numbers=2)
        return lookup.rows <= max_cells * _MAX_KEYS_PER_CELL

    @property
    def is_exact(self) -> bool:
        return self._cells is None

    def sift(self, facts: DataFrame) -> DataFrame:
        """Return the ``facts`` that may match, with upper bounds for the load and flag columns."""
        if self.is_exact:
            join_type = "inner" if self._load or self._flags else "left_semi"
            return join_lookup(
                facts, self._lookup, self._keys.names, join_type, load=self._load
            )
        bitmask_columns = [
            name for name in self._cells.columns if name.startswith("_bits_")
        ]
        predicates = [f"({name} & _bits) = _bits" for name in bitmask_columns]
        return (
            _with_hash_bits(facts, self._keys, self._size)
            .join(broadcast(self._cells), "_cell")
            .filter(" OR ".join(predicates))
            .select(
                "*",
                *(
                    expr(predicate).alias(flag)
                    for flag, predicate in zip(self._flags, predicates)
                ),
            )
            .drop("_cell", "_bits", *bitmask_columns)
        )


def _with_hash_bits(df: DataFrame, key_schema: StructType, num_cells: int) -> DataFrame:
    """Hash each row's join keys to a cell index (``_cell``) and a bitmask (``_bits``).

    Keys are cast to the lookup's types because equal numbers of different types hash differently.
    """
    key_types = {field.name: field.dataType.simpleString() for field in key_schema}
    key_hash = xxhash64(
        *(col(name).try_cast(data_type) for name, data_type in key_types.items())
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
    )
    return (
        df.withColumn("_hash", key_hash)
        .selectExpr(
            "*",
            f"pmod(shiftright(_hash, 18), {num_cells}) AS _cell",
            f"{bitmask_sql} AS _bits",
        )
        .drop("_hash")
    )
