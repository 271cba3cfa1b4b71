"""Summarize baskets with a small collection of frequent itemsets that compresses them well.

Baskets are modelled with an encoding in which frequent symbols have shorter codes. Assigning an
itemset its own symbol saves bits in every basket that contains it, at the one-off cost of a code
table entry (Vreeken et al., *Krimp*, 2011). Itemsets are selected greedily by bits saved. Each item
in a basket can be covered only once, so overlap with an earlier selection reduces the savings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    flatten,
    lit,
    row_number,
)

from cobuy.errors import require_at_least
from cobuy.operators.baskets import count_distinct_baskets
from cobuy.operators.catalogue import with_item_attributes
from cobuy.operators.growth import mine
from cobuy.operators.matching import match_itemsets
from cobuy.plans.joins import join_lookup, union_all
from cobuy.plans.ranking import with_global_rank
from cobuy.plans.staging import StagedFrame, stage, stage_with_ids


def summarize_baskets(
    baskets: DataFrame, min_count: int, min_bits: float = 0
) -> DataFrame:
    """Select itemsets greedily while the best candidate saves more than ``min_bits``.

    Returns ``rank, k, itemset, support, usage, bits_saved``. ``usage`` counts the baskets in which
    an itemset covers previously uncovered items, and ``bits_saved`` is the resulting saving.

    Savings never increase, so an itemset that outranks every candidate it overlaps in any basket
    is guaranteed to be selected with its current saving. All such itemsets are selected in one batch.
    """
    require_at_least(1, min_count=min_count)
    require_at_least(0, min_bits=min_bits)
    distinct_baskets = stage_with_ids(
        count_distinct_baskets(baskets),
        "basket",
        symbols=expr("ifnull(sum(copies * size(items)), 1)"),
    )
    candidates = _mine_candidates(distinct_baskets, min_count)
    bits_saved = expr("(usage - 1) * (plain_bits - log2(symbols / usage))")
    eligible = candidates.frame.withColumn("usage", col("support")).filter(
        bits_saved > min_bits
    )
    matches = stage(match_itemsets(distinct_baskets.frame, eligible).drop("k"))
    selections = []
    while matches.rows or not selections:
        usage_counts = matches.frame.groupBy("itemset").agg(
            F.sum("copies").alias("usage")
        )
        scored = join_lookup(usage_counts, candidates, "itemset").withColumn(
            "bits_saved", bits_saved
        )
        scored = stage(scored.filter(col("bits_saved") > min_bits))
        scores = scored.keep("itemset", "usage", "bits_saved")
        scored_matches = stage(
            join_lookup(matches.frame, scores, "itemset", load="usage").drop("usage")
        )
        matches.release()
        selections.append(
            stage(
                scored.frame.join(
                    _find_conflict_losers(scored_matches.frame), "itemset", "left_anti"
                )
            )
        )
        matches = stage(
            _filter_non_overlapping_uses(
                scored_matches.frame.drop("bits_saved"), selections[-1]
            )
        )
        scored_matches.release()
    selected = union_all(selection.frame for selection in selections)
    return with_global_rank(
        selected, [desc("bits_saved"), "itemset"], "rank"
    ).selectExpr("int(rank) AS rank", "k", "itemset", "support", "usage", "bits_saved")


def _mine_candidates(baskets: StagedFrame, min_count: int) -> StagedFrame:
    """Mine frequent itemsets of two or more items, with the bit cost of encoding each item by item."""
    mined = mine(baskets.frame, min_count, weight="copies")
    item_supports = mined.singles.select("itemset[0] AS item", "support")
    plain_bits_sql = (
        "aggregate(members.support, 0D, (bits, n) -> bits + log2(symbols / n))"
    )
    return stage(
        with_item_attributes(mined.itemsets.filter("k > 1"), item_supports, "item")
        .withColumn("symbols", lit(baskets.metrics["symbols"]))
        .selectExpr(
            "k", "itemset", "support", "symbols", f"{plain_bits_sql} AS plain_bits"
        )
    )


def _find_conflict_losers(scored_matches: DataFrame) -> DataFrame:
    """Return the itemsets that overlap a higher-ranked itemset in at least one basket."""
    item_window = Window.partitionBy("basket", "item").orderBy(
        desc("bits_saved"), "itemset"
    )
    return (
        scored_matches.withColumn("item", explode("itemset"))
        .withColumn("place", row_number().over(item_window))
        .filter("place > 1")
        .select("itemset")
        .distinct()
    )


def _filter_non_overlapping_uses(
    matches: DataFrame, selected: StagedFrame
) -> DataFrame:
    """Keep the matches that do not overlap a selected itemset in the same basket."""
    covered_items = (
        join_lookup(matches, selected.keep("itemset"), "itemset", "left_semi")
        .groupBy("basket")
        .agg(flatten(collect_list("itemset")).alias("covered"))
    )
    return (
        matches.join(covered_items.hint("merge"), "basket", "left")
        .filter("covered IS NULL OR NOT arrays_overlap(itemset, covered)")
        .drop("covered")
    )
