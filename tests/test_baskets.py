"""Tests for building, expanding, trimming and profiling baskets."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import count

from cobuy.operators.baskets import (
    basket_subsets,
    build_baskets,
    count_all_pairs,
    basket_size_distribution,
    trim_baskets,
)
from tests.support import (
    create_baskets_df,
    count_subsets,
    day,
    create_purchases_df,
    generate_baskets,
    collect_sorted_rows,
)


def test_build_baskets_sorts_numerically_keeps_duplicates_and_drops_nulls(spark):
    purchases = create_purchases_df(
        spark,
        [
            (0, "a", [10, 9, 10, None]),
            (0, "A", [9]),
            (1, "a", [100, 9]),
            (0, None, [5]),
        ],
    )
    assert collect_sorted_rows(build_baskets(purchases)) == [
        (day(0), "A", [9]),
        (day(0), "a", [9, 10, 10]),
        (day(1), "a", [9, 100]),
    ]
    customer_baskets = build_baskets(
        purchases, ["customer_id"], dedupe=True, units=count("*")
    )
    assert collect_sorted_rows(customer_baskets) == [
        ("A", [9], 1),
        ("a", [9, 10, 100], 5),
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 4])
def test_basket_subsets_match_brute_force(spark, either_plan, size):
    baskets = generate_baskets(seed=size)
    subsets = basket_subsets(create_baskets_df(spark, baskets), size)
    expected = {s: n for s, n in count_subsets(baskets, size).items() if len(s) == size}
    assert subsets.columns == ["basket_id", "itemset"]
    assert Counter(tuple(row.itemset) for row in subsets.collect()) == expected


def test_count_all_pairs_applies_no_support_threshold(spark, either_plan):
    baskets = generate_baskets(seed=5)
    expected = sorted(
        (*s, n) for s, n in count_subsets(baskets, 2).items() if len(s) == 2
    )
    assert (
        collect_sorted_rows(count_all_pairs(create_baskets_df(spark, baskets)))
        == expected
    )


def test_trim_baskets_preserves_duplicate_rows(spark, either_plan):
    baskets = create_baskets_df(
        spark, [[2, 1, 7, 1], [2, 1, 7, 1], [1, 2, 8, None], [1, 9], None]
    )
    assert (
        collect_sorted_rows(trim_baskets(baskets, min_count=3))
        == [("same", [1, 2], 1)] * 3
    )


def test_size_distribution_counts_pairs_and_triples(spark):
    purchases = create_purchases_df(
        spark, [(0, "a", [1, 1]), (0, "b", [1, 2, 3, 4]), (1, "b", [5])]
    )
    distribution = basket_size_distribution(build_baskets(purchases, units=count("*")))
    assert collect_sorted_rows(distribution) == [
        (1, 2, 3, 0, 0, pytest.approx(2 / 3)),
        (4, 1, 4, 6, 4, 1.0),
    ]
