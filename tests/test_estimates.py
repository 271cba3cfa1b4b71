"""Tests for sampling, sketches and quantiles."""

from __future__ import annotations

import math

import pytest

from cobuy.operators import estimates
from cobuy.operators.baskets import build_baskets
from tests.support import (
    create_baskets_df,
    collect_by_itemset,
    count_subsets,
    create_itemsets_df,
    create_purchases_df,
    generate_baskets,
    collect_sorted_rows,
)

BASKETS = generate_baskets(seed=51)
SUPPORT_COUNTS = count_subsets(BASKETS, 2)


def test_sampling_selects_whole_baskets_and_is_deterministic_per_seed(spark):
    purchases = create_purchases_df(
        spark, [(n % 50, f"c{n}", [1, 2, 2, None]) for n in range(2000)]
    )
    sampled = collect_by_itemset(
        estimates.sampled_itemsets(purchases, 0.25, 5, 2), "estimate"
    )
    assert (
        sampled[(1,)] == sampled[(2,)] == sampled[1, 2] == pytest.approx(2000, rel=0.15)
    )
    repartitioned = estimates.sampled_itemsets(purchases.repartition(7), 0.25, 5, 2)
    assert collect_by_itemset(repartitioned, "estimate") == sampled
    reseeded = estimates.sampled_itemsets(purchases, 0.25, 5, 2, seed=1)
    assert collect_by_itemset(reseeded, "estimate") != sampled


def test_sketch_respects_size_and_error_bounds_under_collisions(
    spark, either_plan, tmp_path
):
    estimates.PairSketch.build(create_baskets_df(spark, BASKETS), 0.02, 0.99).save(
        tmp_path / "sketch"
    )
    sketch = estimates.PairSketch.load(spark, tmp_path / "sketch")
    assert sketch.cells.count() <= sketch.depth * sketch.width == 5 * 136
    pair_counts = {
        pair: count for pair, count in SUPPORT_COUNTS.items() if len(pair) == 2
    } | {(98, 99): 0}
    estimated_counts = collect_by_itemset(
        sketch.estimate(create_itemsets_df(spark, pair_counts)), "estimate"
    )
    for pair, count in pair_counts.items():
        assert (
            count <= estimated_counts[pair] <= count + 0.02 * sum(pair_counts.values())
        )


def test_reach_deduplicates_customers_across_months(spark):
    visits = [
        (0, "", [1, 2]),
        (1, "", [1, 2]),
        (40, "", [2, 1]),
        (40, "b", [1, 2]),
        (70, "c", [1]),
    ]
    baskets = build_baskets(create_purchases_df(spark, visits))
    monthly_reach = estimates.monthly_reach(
        baskets, create_itemsets_df(spark, [(1,), (1, 2)])
    )
    assert collect_sorted_rows(estimates.combine_reach(monthly_reach)) == [
        (1, [1], 5, 3),
        (2, [1, 2], 4, 2),
    ]
    january_reach = estimates.combine_reach(
        monthly_reach.filter("month(month_start) = 1")
    )
    assert collect_sorted_rows(january_reach) == [(1, [1], 2, 1), (2, [1, 2], 2, 1)]


@pytest.mark.parametrize("baskets", [BASKETS, [[1], [1]], []])
def test_support_quantiles_are_exact(spark, baskets):
    expected = []
    for size in (1, 2):
        supports = sorted(
            n for s, n in count_subsets(baskets, size).items() if len(s) == size
        )
        for permille in (100, 500, 999) if supports else ():
            rank = math.ceil(len(supports) * permille / 1000)
            expected.append((size, permille, len(supports), supports[rank - 1]))
    quantiles = estimates.support_quantiles(
        create_baskets_df(spark, baskets), [100, 500, 999]
    )
    assert collect_sorted_rows(quantiles) == expected
