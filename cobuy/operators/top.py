"""Exact mining of the most frequent itemsets of each size, without a minimum support.

Itemsets are ranked by descending support, then by their items. Beam search keeps only the top
itemsets per level, and is exact if everything it pruned ranks below the top results. Otherwise,
those results still bound the true ones, and the next search prunes everything ranked below them.

Standard mining runs first. It is inconclusive when more itemsets tie for the last rank than fit in
the beam, for example when a few baskets share hundreds of items. The fallback breaks ties by
extending prefixes in item order, with no beam limit on the final attempt.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, lit, row_number

from cobuy.errors import require_at_least
from cobuy.operators.baskets import count_distinct_baskets
from cobuy.operators.growth import mine
from cobuy.plans.expansion import estimate_expansion_tasks
from cobuy.plans.joins import join_lookup, union_all
from cobuy.plans.limits import WIDE_BASKET_ITEMS
from cobuy.plans.staging import StagedFrame, materialize, stage, stage_with_ids

# An itemset's sort key: (negated support, items). Smaller keys rank higher.
_RankKey = tuple[int, list]

# Sentinel that sorts after every observed itemset; the bound for sizes with too few results so far.
_LAST_RANK_KEY: _RankKey = (0, [])

# The itemsets found, and a predicate for whether they are complete for a size up to a rank key.
_SearchResult = tuple[DataFrame, Callable[[int, _RankKey], bool]]


def mine_top_itemsets(
    baskets: DataFrame,
    sizes: Sequence[int],
    limit: int,
    beams: Sequence[int] = (2048, 262144),
) -> DataFrame:
    """Return the top ``limit`` itemsets for each of ``sizes``, as ``k, rank, itemset, support``.

    ``beams`` lists the beam widths to try. They affect only the running time.
    """
    require_at_least(1, limit=limit, size=min(sizes))
    distinct_baskets = materialize(
        count_distinct_baskets(baskets).filter(F.size("items") >= min(sizes))
    )
    beam_widths = [max(beam, limit) for beam in beams]
    strategies = [(_mine_with_beam, beam) for beam in beam_widths]
    strategies += [(_extend_prefixes, beam) for beam in (*beam_widths[:1], None)]
    bounds, results = dict.fromkeys(sizes, _LAST_RANK_KEY), []
    for search, beam in strategies:
        itemsets, is_complete = search(distinct_baskets, bounds, beam)
        ranked = _rank_top_itemsets(itemsets, list(bounds), limit)
        for row in ranked.filter(col("rank") == limit).collect():
            bounds[row.k] = min(bounds[row.k], (-row.support, row.itemset))
        completed_sizes = [
            size for size, bound in bounds.items() if is_complete(size, bound)
        ]
        results.append(ranked.filter(col("k").isin(completed_sizes)))
        bounds = {
            size: bound for size, bound in bounds.items() if size not in completed_sizes
        }
        if not bounds:
            break
    return union_all(results)


def _mine_with_beam(
    baskets: DataFrame, bounds: dict[int, _RankKey], beam: int
) -> _SearchResult:
    """Mine with beam search. Results are complete for supports above every beam cutoff."""
    cutoff_supports = []

    def prune_to_beam(level: DataFrame) -> DataFrame:
        top_itemsets, cutoff = _best(level, beam)
        if cutoff:
            cutoff_supports.append(-cutoff[0])
        return top_itemsets.frame

    min_count = max(1, -max(bounds.values())[0])
    itemsets = mine(
        baskets, min_count, max(bounds), weight="copies", prune=prune_to_beam
    ).itemsets
    return itemsets, lambda _, bound: all(
        support < -bound[0] for support in cutoff_supports
    )


def _extend_prefixes(
    baskets: DataFrame, bounds: dict[int, _RankKey], beam: int | None
) -> _SearchResult:
    """Extend prefixes in ascending item order. An itemset never outranks its prefixes, even in a tie."""
    parts = _split_baskets(baskets)
    candidates = parts.withColumn("item", explode("items")).withColumn(
        "itemset", array("item")
    )
    levels, cutoffs = [], {}
    for length in range(1, max(bounds) + 1):
        max_key = max(
            _truncate_rank_key(bound, length)
            for size, bound in bounds.items()
            if size >= length
        )
        supports = candidates.groupBy("itemset").agg(F.sum("copies").alias("support"))
        level, cutoffs[length] = _best(
            supports.filter(_ranks_at_or_before(max_key)), beam
        )
        levels.append(level.frame.withColumn("k", lit(length)))
        if length < max(bounds):
            occurrences = candidates.select(
                "basket", "part", "last_part", "ahead", "itemset"
            )
            matches = join_lookup(
                occurrences, level, "itemset", "left_semi", load="support"
            )
            candidates = _extend_by_one_item(matches, parts)

    def is_complete(size: int, bound: _RankKey) -> bool:
        prefix_cutoffs = (
            (length, cutoff)
            for length, cutoff in cutoffs.items()
            if cutoff and length < size
        )
        return all(
            cutoff >= _truncate_rank_key(bound, length)
            for length, cutoff in prefix_cutoffs
        )

    return union_all(levels), is_complete


def _split_baskets(baskets: DataFrame) -> DataFrame:
    """Split baskets into parts of bounded size; ``ahead`` counts the items in this and later parts."""
    part_size = WIDE_BASKET_ITEMS.get(baskets.sparkSession)
    return (
        stage_with_ids(baskets, "basket")
        .frame.withColumn("last_part", expr(f"int((size(items) - 1) DIV {part_size})"))
        .withColumn("part", expr("explode(sequence(0, last_part))"))
        .withColumn("ahead", F.size("items") - col("part") * part_size)
        .withColumn("items", F.slice("items", col("part") * part_size + 1, part_size))
    )


def _extend_by_one_item(matches: DataFrame, parts: DataFrame) -> DataFrame:
    """Extend each matched itemset with each later item in its basket, joining on basket and part."""
    staged = stage(matches, steps=expr("ifnull(sum(ahead), 0)"))
    num_tasks = estimate_expansion_tasks(parts.sparkSession, staged.metrics["steps"])
    join_keys = ["basket", "part"]
    remaining_parts_sql = "explode(sequence(part, last_part)) AS part"
    return (
        staged.frame.selectExpr("basket", "itemset", remaining_parts_sql)
        .repartition(num_tasks, *join_keys)
        .join(parts.repartition(num_tasks, *join_keys).hint("merge"), join_keys)
        .withColumn("item", explode("items"))
        .filter("item > element_at(itemset, -1)")
        .withColumn("itemset", expr("itemset || array(item)"))
    )


def _best(level: DataFrame, beam: int | None) -> tuple[StagedFrame, _RankKey | None]:
    """Return the top ``beam`` itemsets, and the last one's rank key if others may have been pruned."""
    top_itemsets = (
        level.orderBy(desc("support"), "itemset").limit(beam) if beam else level
    )
    staged = stage(
        top_itemsets, last=expr("max(struct(-support AS shortfall, itemset))")
    )
    return staged, tuple(staged.metrics["last"]) if staged.rows == beam else None


def _rank_top_itemsets(itemsets: DataFrame, sizes: list[int], limit: int) -> DataFrame:
    order = desc("support"), col("itemset")
    top_itemsets = union_all(
        itemsets.filter(f"k = {size}").orderBy(*order).limit(limit) for size in sizes
    )
    rank = row_number().over(Window.partitionBy("k").orderBy(*order))
    return materialize(
        top_itemsets.select("k", rank.alias("rank"), "itemset", "support")
    )


def _ranks_at_or_before(rank_key: _RankKey) -> Column:
    if rank_key == _LAST_RANK_KEY:
        return lit(True)
    support = col("support")
    min_count = -rank_key[0]
    return (support > min_count) | (
        (support == min_count) & (col("itemset") <= lit(rank_key[1]))
    )


def _truncate_rank_key(rank_key: _RankKey, length: int) -> _RankKey:
    return rank_key[0], rank_key[1][:length]
