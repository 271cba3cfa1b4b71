"""Joins between a large DataFrame and a lookup table of known size."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cobuy.plans.staging import StagedFrame

# A key is hot if it has more than 1 / _HOT_KEY_SHARES of all rows, so this also caps the hot key count.
_HOT_KEY_SHARES = 4096


def join_lookup(
    facts: DataFrame,
    lookup: StagedFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    load: str | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` with an inner, left, semi or anti join.

    The lookup is broadcast if it is within the broadcast limits, and shuffled otherwise. In a
    shuffle join, hot keys are salted if ``load`` names a lookup column with the number of fact rows
    per key. Without it, adaptive query execution (AQE) splits the skewed partitions.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if lookup.fits_broadcast:
        return facts.join(broadcast(lookup.frame), keys, how)
    if load is None:
        return splittable_join(facts, lookup.frame, keys, how)
    return _salted_join(facts, lookup.frame, keys, how, load)


def splittable_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Build a shuffle join whose skewed partitions AQE is always allowed to split.

    Spark skips skew join optimization if an adjacent operator shares the join's partitioning. The
    redundant hash join key ensures that none does.
    """
    key_hash = F.hash(*keys)
    keyed_lookup = lookup.withColumn("_digest", key_hash).hint("merge")
    return (
        facts.withColumn("_digest", key_hash)
        .join(keyed_lookup, [*keys, "_digest"], how)
        .drop("_digest")
    )


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str, load: str
) -> DataFrame:
    """Join with each hot key salted in proportion to its load; other keys are not replicated."""
    threshold = float(lookup.agg(F.sum(load)).first()[0] or 1) / _HOT_KEY_SHARES
    hot_keys = broadcast(
        lookup.filter(col(load) > threshold).select(
            *keys, ceil(col(load) / threshold).alias("_ways")
        )
    )
    num_salts = coalesce("_ways", lit(1))
    salted_facts = facts.join(hot_keys, keys, "left").select(
        *facts.columns, pmod(xxhash64(*facts.columns), num_salts).alias("_salt")
    )
    replicated_lookup = lookup.join(hot_keys, keys, "left").select(
        *lookup.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    return salted_facts.join(
        replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, frames)
