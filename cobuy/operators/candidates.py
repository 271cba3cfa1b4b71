"""Apriori candidate generation from the previous level's frequent itemsets.

This is the join and prune step of Agrawal and Srikant, *Fast Algorithms for Mining Association
Rules* (VLDB 1994). It does not scan the baskets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, explode, expr, lit, sort_array

from cobuy.errors import require_at_least
from cobuy.functions.itemsets import collect_in_order, immediate_subsets
from cobuy.plans.expansion import (
    explode_pairs,
    total_pair_count,
    generate_pairs_per_group,
)
from cobuy.plans.joins import join_lookup
from cobuy.plans.limits import EXPANSION_ROWS
from cobuy.plans.staging import StagedFrame, stage


def generate_candidates(frequent: DataFrame, size: int | None = None) -> DataFrame:
    """Generate the itemsets of ``size`` items whose immediate subsets are all in ``frequent``.

    If ``size`` is omitted, candidates of size 3 and above are generated in a single pass.

    To limit skew, itemsets are joined on their *rarest* items rather than their smallest. This
    keeps an item that appears in most itemsets out of the join keys, and bounds the number of
    itemsets per prefix by the square root of the total item count across all itemsets.
    """
    require_at_least(2, size=size)
    if size == 2:
        return join_candidates(frequent, size).select("k", "itemset")
    staged_frequent = _stage_frequent_sets(frequent, size)
    prefix_groups = (
        _split_last(_sort_items_by_degree(staged_frequent.frame))
        .groupBy("prefix")
        .agg(collect_list("last").alias("lasts"))
        .filter("size(lasts) > 1")
    )
    # An estimate is enough for small inputs. For large ones, count the pairs first so that the
    # expansion is spread over enough tasks.
    expected_pairs = staged_frequent.rows**1.5
    if expected_pairs > EXPANSION_ROWS.get(frequent.sparkSession):
        staged_groups = stage(prefix_groups, pairs=total_pair_count("lasts"))
        prefix_groups = staged_groups.frame
        expected_pairs = staged_groups.metrics["pairs"]
    candidates = _merge_sibling_sets(
        explode_pairs(prefix_groups, "lasts", "first", "second", expected_pairs)
    )
    for subset in _unchecked_subsets(staged_frequent):
        candidates = join_lookup(
            candidates.withColumn("subset", subset),
            staged_frequent,
            "subset",
            "left_semi",
        )
    return candidates.select("k", "itemset")


def join_candidates(frequent: DataFrame, size: int) -> DataFrame:
    """Return unpruned candidates: unions of two itemsets that differ only in their largest item.

    ``missing_subsets`` counts the immediate subsets not in ``frequent``. The output is quadratic
    in the number of itemsets sharing a prefix; :func:`generate_candidates` avoids building it.
    """
    require_at_least(2, size=size)
    staged_frequent = _stage_frequent_sets(frequent, size)
    pairs = generate_pairs_per_group(
        _split_last(staged_frequent.frame), ["prefix"], "last", "first", "second"
    )
    candidates = _merge_sibling_sets(pairs).withColumn("missing_subsets", lit(0))
    subset_lookup = staged_frequent.select("subset", "TRUE AS found")
    for subset in _unchecked_subsets(staged_frequent):
        candidates = (
            join_lookup(
                candidates.withColumn("subset", subset), subset_lookup, "subset", "left"
            )
            .withColumn("missing_subsets", expr("missing_subsets + int(found IS NULL)"))
            .drop("found")
        )
    return candidates.select("k", "itemset", "missing_subsets")


def with_subset_supports(itemsets: DataFrame, supports: DataFrame) -> DataFrame:
    """Return one row per itemset and immediate ``subset``, with ``subset_support`` if known."""
    support_lookup = stage(
        supports.selectExpr("itemset AS subset", "support AS subset_support")
    )
    subsets = itemsets.withColumn("subset", explode(immediate_subsets("itemset")))
    return join_lookup(subsets, support_lookup, "subset", "left")


def _stage_frequent_sets(frequent: DataFrame, size: int | None) -> StagedFrame:
    size_filter = (
        F.size("itemset") > 1 if size is None else F.size("itemset") == size - 1
    )
    itemsets = (
        frequent.filter(size_filter)
        .select(sort_array("itemset").alias("subset"))
        .distinct()
    )
    return stage(itemsets, longest=expr("ifnull(max(size(subset)), 1)"))


def _sort_items_by_degree(itemsets: DataFrame) -> DataFrame:
    exploded = itemsets.withColumn("item", explode("subset"))
    degrees = stage(exploded.groupBy("item").agg(count("*").alias("degree")))
    return (
        join_lookup(exploded, degrees, "item", load="degree")
        .groupBy("subset")
        .agg(collect_in_order("item", "degree").alias("ordered"))
        .selectExpr("ordered AS subset")
    )


def _split_last(itemsets: DataFrame) -> DataFrame:
    return itemsets.selectExpr(
        "slice(subset, 1, size(subset) - 1) AS prefix", "element_at(subset, -1) AS last"
    )


def _merge_sibling_sets(sibling_pairs: DataFrame) -> DataFrame:
    return sibling_pairs.selectExpr(
        "prefix",
        "size(prefix) + 2 AS k",
        "sort_array(concat(prefix, array(first, second))) AS itemset",
    )


def _unchecked_subsets(staged_frequent: StagedFrame) -> list[Column]:
    """Return expressions for the subsets formed by removing one prefix item from a candidate.

    The two itemsets joined to form the candidate are already known to be frequent.
    """
    return [
        expr(
            f"array_remove(itemset, element_at(prefix, least({position}, size(prefix))))"
        )
        for position in range(1, staged_frequent.metrics["longest"])
    ]
