"""Running counts over a stream of complete baskets."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, explode, expr
from pyspark.sql.streaming import StreamingQuery

from cobuy.functions.itemsets import immediate_subsets
from cobuy.operators.baskets import normalize_baskets
from cobuy.operators.growth import mine
from cobuy.operators.matching import ItemsetIndex
from cobuy.plans.joins import join_lookup
from cobuy.plans.staging import materialize, stage
from cobuy.sources.store import TableStore, PendingCommit
from cobuy.streaming.sink import AVAILABLE_NOW_TRIGGER, Trigger, start_store_stream

SUPPORTS_TABLE = "supports"
HEAVY_PAIRS_TABLE = "heavy_pairs"
TRACKED_PAIRS_TABLE = "tracked_pairs"


def track_watch_list(
    baskets: DataFrame,
    output: str,
    watched: ItemsetIndex,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain ``supports``, the running support of each watched itemset seen at least once.

    Restarting with a different watch list is rejected, because the counts for new itemsets would
    miss earlier baskets.
    """

    def apply_batch(batch: DataFrame, store: TableStore, commit: PendingCommit) -> None:
        batch_supports = watched.count(batch)
        supports = (
            batch_supports.unionByName(
                store.read(SUPPORTS_TABLE, empty=batch_supports.schema)
            )
            .groupBy("k", "itemset")
            .agg(F.sum("support").alias("support"))
        )
        commit.replace(SUPPORTS_TABLE, supports)

    return start_store_stream(
        baskets, output, apply_batch, trigger, watched=watched.fingerprint
    )


def track_heavy_pairs(
    baskets: DataFrame,
    output: str,
    min_share: Fraction,
    error: Fraction,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain ``heavy_pairs`` by lossy counting (Manku and Motwani, 2002) without storing baskets.

    After N baskets, the table includes every pair with support of at least ``min_share`` x N and
    none below (``min_share`` - ``error``) x N. ``estimate`` undercounts by at most ``error`` x N.

    Each tracked pair has a count and a ``slack``, an upper bound on its support before tracking
    began. A pair is pruned once their sum is within the error bound. New pairs that would be pruned
    immediately are skipped, so each batch is mined rather than exploded into all its pairs.
    """
    if not 0 < error < min_share <= 1:
        raise ValueError(
            "error must be above 0 and below min_share, which is at most 1"
        )
    schema = f"itemset {baskets.schema['items'].dataType.simpleString()}, estimate LONG, slack LONG"

    def apply_batch(batch: DataFrame, store: TableStore, commit: PendingCommit) -> None:
        prev_count = store.note("baskets", 0)
        total_count = commit.notes["baskets"] = prev_count + batch.count()
        prev_max_error = math.floor(error * prev_count)
        max_error = math.floor(error * total_count)
        stored = store.read(TRACKED_PAIRS_TABLE, empty=schema)
        deltas = _count_candidate_pairs(
            batch, stored, newcomers_above=max_error - prev_max_error
        )
        tracked = materialize(
            stored.union(deltas.selectExpr("itemset", "support", f"{prev_max_error}"))
            .groupBy("itemset")
            .agg(F.sum("estimate").alias("estimate"), F.min("slack").alias("slack"))
            .filter(expr("estimate + slack") > max_error)
        )
        heavy_pairs = tracked.filter(
            col("estimate") >= math.ceil((min_share - error) * total_count)
        )
        commit.replace(TRACKED_PAIRS_TABLE, tracked)
        commit.replace(HEAVY_PAIRS_TABLE, heavy_pairs.drop("slack"))

    return start_store_stream(baskets, output, apply_batch, trigger, error=str(error))


def _count_candidate_pairs(
    batch: DataFrame, tracked: DataFrame, newcomers_above: int
) -> DataFrame:
    """Count batch support for tracked pairs and for new pairs exceeding ``newcomers_above``."""
    required_itemsets = stage(
        tracked.select(
            explode(array_append(immediate_subsets("itemset"), col("itemset")))
        )
        .distinct()
        .selectExpr("col AS itemset", "true AS is_wanted")
    )

    def prune_level(level: DataFrame) -> DataFrame:
        flagged = join_lookup(level, required_itemsets, "itemset", "left")
        return flagged.filter(f"is_wanted OR support > {newcomers_above}")

    return mine(normalize_baskets(batch), 1, 2, prune=prune_level).itemsets.filter(
        "k = 2"
    )
