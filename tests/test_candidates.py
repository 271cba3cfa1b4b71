"""Tests for candidate generation and matching itemsets against baskets."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from cobuy import count_support, generate_candidates, join_candidates, match_itemsets
from cobuy.operators.matching import ItemsetIndex
from tests.support import (
    LARGE_DATA_SETTINGS,
    create_baskets_df,
    collect_by_itemset,
    count_subsets,
    create_itemsets_df,
    generate_baskets,
    settings,
)


def generate_itemsets(size: int, fraction: float, num_items: int = 11) -> list[tuple]:
    rng = random.Random(size)
    return [
        s
        for s in combinations(range(-2, num_items - 2), size)
        if rng.random() < fraction
    ]


def missing_subsets(itemset: tuple, frequent_itemsets: list[tuple]) -> int:
    return sum(
        subset not in frequent_itemsets
        for subset in combinations(itemset, len(itemset) - 1)
    )


def test_join_and_prune_with_duplicate_itemset(spark):
    triples = [(1, 2, 3), (1, 2, 4), (1, 3, 4), (1, 3, 5), (2, 3, 4), (1, 3, 4)]
    frequent_df = create_itemsets_df(spark, triples)
    joined = collect_by_itemset(join_candidates(frequent_df, 4), "missing_subsets")
    assert joined == {(1, 2, 3, 4): 0, (1, 3, 4, 5): 2}
    assert collect_by_itemset(generate_candidates(frequent_df, 4), "k") == {
        (1, 2, 3, 4): 4
    }


@pytest.mark.parametrize("size", [2, 3, 4, 5])
def test_candidates_match_brute_force(spark, either_plan, size):
    frequent_itemsets = generate_itemsets(size - 1, 0.75)
    frequent_df = create_itemsets_df(spark, frequent_itemsets)
    expected_joined = {
        itemset: missing_subsets(itemset, frequent_itemsets)
        for itemset in generate_itemsets(size, 1)
        if itemset[:-1] in frequent_itemsets
        and (*itemset[:-2], itemset[-1]) in frequent_itemsets
    }
    assert (
        collect_by_itemset(join_candidates(frequent_df, size), "missing_subsets")
        == expected_joined
    )
    expected_pruned = {
        itemset: size
        for itemset, num_missing in expected_joined.items()
        if not num_missing
    }
    assert (
        collect_by_itemset(generate_candidates(frequent_df, size), "k")
        == expected_pruned
    )


def test_generates_candidates_of_all_sizes_in_one_pass(spark):
    frequent_itemsets = [
        itemset for size in (1, 2, 3, 4) for itemset in generate_itemsets(size, 0.7)
    ]
    all_itemsets = (
        itemset for size in (3, 4, 5) for itemset in generate_itemsets(size, 1)
    )
    expected = {
        s: len(s) for s in all_itemsets if not missing_subsets(s, frequent_itemsets)
    }
    assert (
        collect_by_itemset(
            generate_candidates(create_itemsets_df(spark, frequent_itemsets)), "k"
        )
        == expected
    )


def test_skewed_prefix_does_not_cause_quadratic_join(spark):
    """Using the smallest item as the join key would produce 20 billion rows here."""
    skewed_pairs = spark.range(1, 200_001).selectExpr("array(0L, id) AS itemset")
    frequent_df = skewed_pairs.union(spark.range(1, 4).selectExpr("array(id, id + 1)"))
    assert set(collect_by_itemset(generate_candidates(frequent_df, 3), "k")) == {
        (0, 1, 2),
        (0, 2, 3),
        (0, 3, 4),
    }


def test_count_support_handles_mixed_itemset_sizes(spark, either_plan):
    baskets = generate_baskets(seed=3)
    itemsets = [
        itemset for size in (1, 2, 3, 5) for itemset in generate_itemsets(size, 0.4)
    ]
    candidates = create_itemsets_df(
        spark, [*itemsets, itemsets[-1][::-1], (1, 999), ()]
    )
    expected_support = count_subsets(baskets, 5)
    baskets_df = create_baskets_df(spark, baskets)
    assert collect_by_itemset(count_support(baskets_df, candidates, 0)) == {
        itemset: expected_support[itemset] for itemset in [*itemsets, (1, 999)]
    }
    assert collect_by_itemset(count_support(baskets_df, candidates, 3)) == {
        itemset: expected_support[itemset]
        for itemset in itemsets
        if expected_support[itemset] >= 3
    }


def test_match_itemsets_preserves_basket_columns(spark, either_plan):
    rows = [
        (index % 4 or None, items)
        for index, items in enumerate(generate_baskets(seed=4))
    ]
    itemsets = generate_itemsets(2, 0.3) + generate_itemsets(3, 0.3)
    baskets_df = spark.createDataFrame(rows, "till INT, items ARRAY<BIGINT>")
    matches = match_itemsets(baskets_df, create_itemsets_df(spark, itemsets + itemsets))
    assert Counter(
        (row.till, row.k, tuple(row.itemset)) for row in matches.collect()
    ) == Counter(
        (till, len(itemset), itemset)
        for till, items in rows
        for itemset in itemsets
        if set(itemset) <= set(items or ())
    )


def test_empty_itemset_input_returns_no_rows(spark, either_plan):
    baskets = create_baskets_df(spark, generate_baskets(seed=1))
    assert count_support(baskets, create_itemsets_df(spark, []), 0).isEmpty()
    assert generate_candidates(create_itemsets_df(spark, []), 3).isEmpty()


def test_index_avoids_full_basket_shuffles_and_hot_item_roots(spark, capsys):
    with settings(spark, LARGE_DATA_SETTINGS):
        index = ItemsetIndex(
            create_itemsets_df(spark, [(0, item, item + 1) for item in range(1, 9)])
        )
        index.count(create_baskets_df(spark, generate_baskets(seed=1))).explain(
            "formatted"
        )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and not any("items#" in columns for columns in shuffle_inputs)
    assert 0 not in {row.item for row in index.roots.collect()}
