"""Tests for mining frequent items, pairs and itemsets."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql.functions import col, pmod

from cobuy import frequent_items, frequent_itemsets, frequent_pairs, mine
from cobuy.operators.baskets import normalize_baskets
from cobuy.operators.growth import mine_second_level
from cobuy.operators.mining import count_items
from tests.support import (
    create_baskets_df,
    brute_force_itemsets,
    collect_by_itemset,
    count_subsets,
    create_itemsets_df,
    generate_baskets,
    collect_sorted_rows,
)


def test_itemsets_match_agrawal_srikant_example(spark):
    baskets_df = create_baskets_df(spark, [[1, 3, 4], [2, 3, 5], [1, 2, 3, 5], [2, 5]])
    singletons = {(1,): 2, (2,): 3, (3,): 3, (5,): 3}
    pairs = {(1, 3): 2, (2, 3): 2, (2, 5): 3, (3, 5): 2}
    assert collect_by_itemset(frequent_itemsets(baskets_df, 2)) == {
        **singletons,
        **pairs,
        (2, 3, 5): 2,
    }
    assert (
        collect_by_itemset(frequent_itemsets(baskets_df, 2, max_size=1)) == singletons
    )
    assert collect_by_itemset(frequent_pairs(baskets_df, 2)) == pairs


@pytest.mark.parametrize(("min_count", "max_size"), [(1, 3), (2, 4), (3, None), (9, 2)])
def test_itemsets_match_brute_force(spark, either_plan, min_count, max_size):
    baskets = generate_baskets(seed=min_count)
    itemsets_df = frequent_itemsets(
        create_baskets_df(spark, baskets), min_count, max_size
    )
    expected = brute_force_itemsets(baskets, min_count, max_size or 8)
    assert collect_by_itemset(itemsets_df, "k", "support") == {
        s: (len(s), n) for s, n in expected.items()
    }


def test_itemsets_match_fp_growth(spark):
    baskets_df = normalize_baskets(
        create_baskets_df(spark, generate_baskets(seed=11, count=400))
    )
    model = FPGrowth(minSupport=3.5 / baskets_df.count()).fit(baskets_df)
    expected_df = model.freqItemsets.selectExpr(
        "sort_array(items) AS itemset", "freq AS support"
    )
    assert collect_by_itemset(frequent_itemsets(baskets_df, 4)) == collect_by_itemset(
        expected_df
    )


@pytest.mark.parametrize("min_count", [2, 3, 5])
def test_support_is_exact_with_skewed_basket_sizes(spark, either_plan, min_count):
    rng = random.Random(min_count)
    wide_baskets = [rng.sample(range(60), 25) for _ in range(6)]
    baskets = [
        *wide_baskets,
        wide_baskets[0],
        *(rng.sample(range(20), 3) for _ in range(50)),
    ]
    itemsets_df = frequent_itemsets(create_baskets_df(spark, baskets), min_count, 3)
    assert collect_by_itemset(itemsets_df) == brute_force_itemsets(
        baskets, min_count, 3
    )


def test_full_catalogue_basket_is_not_expanded(spark):
    """Expanding the 40,000-item basket into pairs alone would produce 800 million rows."""
    small_baskets_df = spark.range(10_000).selectExpr(
        "sequence(4 * id, 4 * id + 3) AS items"
    )
    full_basket_df = spark.range(1).selectExpr("sequence(0L, 39999L) AS items")
    itemsets_df = frequent_itemsets(small_baskets_df.union(full_basket_df), 2)
    assert collect_sorted_rows(itemsets_df.groupBy("k", "support").count()) == [
        (1, 2, 40_000),
        (2, 2, 60_000),
        (3, 2, 40_000),
        (4, 2, 10_000),
    ]


def test_counting_occurrences_affects_only_single_items(spark):
    baskets_df = create_baskets_df(spark, [[7, 7, 7], [8, 8, 9], [9, None, 8, 9], None])
    assert collect_by_itemset(frequent_itemsets(baskets_df, 2)) == {
        (8,): 2,
        (9,): 2,
        (8, 9): 2,
    }
    by_occurrences_df = frequent_itemsets(baskets_df, 2, count="occurrences")
    assert collect_by_itemset(by_occurrences_df) == {
        (7,): 3,
        (8,): 3,
        (9,): 3,
        (8, 9): 2,
    }
    assert collect_sorted_rows(count_items(baskets_df)) == [
        (7, 3, 1),
        (8, 3, 2),
        (9, 3, 2),
    ]


def test_support_is_aggregated_across_partitions(spark):
    baskets_df = create_baskets_df(spark, [[7, 8], [7], [8, 7]]).repartition(3)
    assert collect_by_itemset(frequent_itemsets(baskets_df, 2)) == {
        (7,): 3,
        (8,): 2,
        (7, 8): 2,
    }


def test_string_items_match_exactly_and_sort_by_bytes(spark):
    baskets = [
        ["b10", "b2", "B2"],
        ["b2", "b10", "b2", None],
        ["b2 ", "é", ""],
        ["", "é"],
    ]
    itemsets_df = frequent_itemsets(create_baskets_df(spark, baskets, "STRING"), 2)
    assert collect_by_itemset(itemsets_df) == brute_force_itemsets(baskets, 2, 3)


def test_pairs_can_be_limited_to_given_items(spark, either_plan):
    baskets_df = create_baskets_df(spark, [[1, 2, 3], [3, 2, 1], [1, 3]])
    allowed_items_df = create_itemsets_df(spark, [(1,), (3,), (3,), (99,)])
    assert collect_by_itemset(frequent_pairs(baskets_df, 2, allowed_items_df)) == {
        (1, 3): 3
    }


def test_mine_computes_weighted_support_and_sums_per_group(spark, either_plan):
    rows = [
        (i % 2, i % 3, i, items) for i, items in enumerate(generate_baskets(seed=7))
    ]
    baskets_df = spark.createDataFrame(
        rows, "shop INT, copies INT, tip INT, items ARRAY<BIGINT>"
    )
    result = mine(
        normalize_baskets(baskets_df), 4, 3, by=["shop"], weight="copies", sums=["tip"]
    )
    assert result.total == sum(copies for _, copies, _, _ in rows)
    for shop in (0, 1):
        supports, tips = Counter(), Counter()
        for _, copies, tip, items in rows[shop::2]:
            for itemset in count_subsets([items], 3):
                supports[itemset] += copies
                tips[itemset] += tip
        actual = collect_by_itemset(
            result.itemsets.filter(col("shop") == shop), "support", "tip"
        )
        assert actual == {s: (n, tips[s]) for s, n in supports.items() if n >= 4}


def test_second_level_accepts_items_counted_by_occurrence(spark, either_plan):
    baskets = [*generate_baskets(seed=5), [77, 77, 77, 78, 78, 78]]
    baskets_df = create_baskets_df(spark, baskets)
    pairs_df = mine_second_level(
        normalize_baskets(baskets_df), frequent_items(baskets_df, 3, "occurrences"), 3
    )
    expected = brute_force_itemsets(baskets, 3, 2)
    assert collect_by_itemset(pairs_df) == {
        s: n for s, n in expected.items() if len(s) == 2
    }


def test_itemsets_contain_only_compatible_items(spark, either_plan):
    baskets = generate_baskets(seed=6)
    baskets_df = normalize_baskets(create_baskets_df(spark, baskets))
    result = mine(
        baskets_df, 3, compatible=lambda left, right: pmod(left, 3) != pmod(right, 3)
    )
    expected = brute_force_itemsets(baskets, 3, 4)
    assert collect_by_itemset(result.itemsets) == {
        s: n for s, n in expected.items() if len({item % 3 for item in s}) == len(s)
    }


@pytest.mark.parametrize("baskets", [[], [None, []], [[1, 2]]])
def test_no_frequent_items_returns_empty_df_with_expected_schema(spark, baskets):
    itemsets_df = frequent_itemsets(create_baskets_df(spark, baskets), 2)
    assert itemsets_df.dtypes == [
        ("k", "int"),
        ("itemset", "array<bigint>"),
        ("support", "bigint"),
    ]
    assert itemsets_df.isEmpty()


def test_invalid_arguments_are_rejected(spark):
    baskets_df = create_baskets_df(spark, [[1]])
    with pytest.raises(ValueError, match="min_count"):
        frequent_itemsets(baskets_df, 0)
    with pytest.raises(ValueError, match="max_size"):
        frequent_itemsets(baskets_df, 1, 0)
    with pytest.raises(ValueError, match="occurrences"):
        frequent_items(baskets_df, 1, "units")
