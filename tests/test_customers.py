"""Tests for segments, seasonality and customer journeys."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql.functions import col
from cobuy.operators import journeys, segments
from cobuy.operators.baskets import build_baskets
from cobuy.operators.lookalikes import find_lookalike_customers
from cobuy.operators.promotions import promotion_lift
from tests.support import (
    group_visits_into_baskets,
    brute_force_itemsets,
    collect_by_itemset,
    count_subsets,
    day,
    create_purchases_df,
    generate_visits,
    collect_sorted_rows,
)

VISITS = generate_visits(seed=41, count=70)

# Each customer's baskets as (day, articles), oldest first.
HISTORIES = defaultdict(list)
for (bought, customer), articles in sorted(group_visits_into_baskets(VISITS).items()):
    HISTORIES[customer].append((bought, articles))


@pytest.fixture
def shops(spark):
    rows = [("a", [1, 2])] * 2 + [("b", [1])] + [("b", [3])] * 3
    return spark.createDataFrame(rows, ["shop", "items"])


def test_age_bands(spark):
    ages = spark.createDataFrame([(None,), (-1,), (0,), (19,), (124,)], "age INT")
    bands = [row[0] for row in ages.select(segments.age_band(col("age"))).collect()]
    assert bands == [-1, -1, 0, 10, 120]


def test_affinity_baseline_includes_segments_where_itemset_is_infrequent(
    shops, either_plan
):
    assert collect_by_itemset(
        segments.compute_segment_affinity(shops, "shop", 2, 2), "shop", "affinity"
    ) == {
        (1,): ("a", 2.0),
        (2,): ("a", 3.0),
        (1, 2): ("a", 3.0),
        (3,): ("b", 1.5),
    }


def test_contrast_compares_relative_support_and_handles_single_segment(shops):
    contrast = segments.mine_contrast_itemsets(shops, "shop", 2, 1, min_ratio=4)
    assert collect_by_itemset(contrast, "other_support", "ratio") == {
        (1,): (1, 4.0),
        (2,): (0, None),
        (3,): (0, None),
    }
    assert (1,) not in collect_by_itemset(
        segments.mine_contrast_itemsets(shops, "shop", 2, 1, min_ratio=5)
    )
    single_segment = segments.mine_contrast_itemsets(
        shops.filter("shop = 'b'"), "shop", 2, 1, min_ratio=2
    )
    assert collect_sorted_rows(single_segment) == [("b", 1, [3], 3, 0, None)]


def test_trends_skip_months_without_baskets(spark, either_plan):
    days = [0, 31, 32, 60, 61, 91, 152, 153, 213]
    baskets = build_baskets(
        create_purchases_df(spark, [(offset, "a", [1]) for offset in days])
    )
    trends = segments.compute_monthly_trends(baskets, 2, 2)
    assert collect_sorted_rows(
        trends, "month_start", "support", "previous_support", "trend"
    ) == [
        (date(2024, 2, 1), 2, 1, "entered"),
        (date(2024, 3, 1), 2, 2, "stayed"),
        (date(2024, 4, 1), 1, 2, "left"),
        (date(2024, 6, 1), 2, 0, "entered"),
    ]


def test_week_below_min_support_ends_season(spark):
    weekly_counts = [2, 3, 3, 1, 2, 2, 0, 5]
    visits = [
        (7 * week + weekday, "a", [1, 2])
        for week, n in enumerate(weekly_counts)
        for weekday in range(n)
    ]
    seasons = segments.find_selling_seasons(
        build_baskets(create_purchases_df(spark, visits)), 2
    )
    assert collect_sorted_rows(seasons) == [
        ([1, 2], day(0), 3, 8, day(7)),
        ([1, 2], day(28), 2, 4, day(28)),
    ]


def test_history_itemsets_count_each_customer_once(spark, either_plan):
    customer_baskets = [
        [articles for _, articles in history] for history in HISTORIES.values()
    ]
    customer_counts = brute_force_itemsets(
        (set().union(*baskets) for baskets in customer_baskets), 5, 3
    )
    same_day_counts = Counter(
        itemset for baskets in customer_baskets for itemset in count_subsets(baskets, 3)
    )
    actual = journeys.history_itemsets(create_purchases_df(spark, VISITS), 5, 3)
    assert collect_by_itemset(actual, "customers", "same_day_customers") == {
        itemset: (num_customers, same_day_counts[itemset])
        for itemset, num_customers in customer_counts.items()
    }


def test_trip_baskets_sessionize_visits_by_max_gap(spark, either_plan):
    visits = [
        (0, "a", [1]),
        (3, "a", [2, 1]),
        (6, "a", [3]),
        (8, "a", [None]),
        (10, "a", [4]),
    ]
    trips = journeys.trip_baskets(
        create_purchases_df(spark, [*visits, (8, "b", [5])]), 3
    )
    assert collect_sorted_rows(trips) == [
        ("a", 0, [1, 2, 3]),
        ("a", 1, [4]),
        ("b", 0, [5]),
    ]


def test_sequential_patterns_match_brute_force(spark, either_plan):
    customer_counts = Counter()
    for history in HISTORIES.values():
        visit_subsets = [list(count_subsets([articles], 2)) for _, articles in history]
        subsequences = (
            visits
            for length in (2, 3)
            for visits in combinations(visit_subsets, length)
        )
        patterns = (pattern for visits in subsequences for pattern in product(*visits))
        customer_counts.update(
            {pattern for pattern in patterns if sum(map(len, pattern)) <= 3}
        )
    expected = [
        (list(map(list, pattern)), n)
        for pattern, n in customer_counts.items()
        if n >= 3
    ]
    actual = journeys.mine_sequential_patterns(create_purchases_df(spark, VISITS), 3)
    assert collect_sorted_rows(actual) == sorted(expected)


def test_next_visit_rules_match_brute_force(spark, either_plan):
    antecedent_counts = Counter()
    gaps = defaultdict(list)
    for history in HISTORIES.values():
        for (prev_day, prev_articles), (next_day, next_articles) in pairwise(history):
            antecedent_counts.update(prev_articles)
            for transition in product(prev_articles, next_articles):
                gaps[transition].append(next_day - prev_day)
    expected = [
        (
            *transition,
            len(gap_days),
            len(gap_days) / antecedent_counts[transition[0]],
            sum(gap_days) / len(gap_days),
        )
        for transition, gap_days in sorted(gaps.items())
        if len(gap_days) >= 4
    ]
    assert (
        collect_sorted_rows(
            journeys.next_visit_rules(create_purchases_df(spark, VISITS), 4)
        )
        == expected
    )


def test_repeat_purchases_match_brute_force(spark):
    expected = {}
    for itemset, support in brute_force_itemsets(
        group_visits_into_baskets(VISITS).values(), 3, 3
    ).items():
        days_per_customer = [
            [d for d, basket in history if set(itemset) <= basket]
            for history in HISTORIES.values()
        ]
        gaps = [
            next_day - prev_day
            for days in days_per_customer
            for prev_day, next_day in pairwise(days)
        ]
        mean_gap = pytest.approx(sum(gaps) / len(gaps)) if gaps else None
        expected[itemset] = (
            support,
            sum(map(bool, days_per_customer)),
            sum(len(d) > 1 for d in days_per_customer),
            mean_gap,
        )
    actual = journeys.repeat_purchases(create_purchases_df(spark, VISITS), 3, 3)
    assert collect_by_itemset(actual, *actual.columns[2:]) == expected


def test_lookalikes_match_brute_force(spark, either_plan):
    rng = random.Random(4)
    customer_items = {
        f"c{n}": {0, *rng.sample(range(n % 5, n % 5 + 14), n % 13)} for n in range(120)
    }
    expected = [
        (
            a,
            b,
            len(customer_items[a] & customer_items[b]),
            len(customer_items[a] & customer_items[b])
            / len(customer_items[a] | customer_items[b]),
        )
        for a, b in combinations(sorted(customer_items), 2)
    ]
    purchases = create_purchases_df(
        spark, [(n, *entry) for entry in customer_items.items() for n in (0, 1)]
    )
    actual = find_lookalike_customers(purchases, 3, Fraction(1, 2))
    assert collect_sorted_rows(actual) == [
        row for row in expected if row[2] >= 3 and row[3] >= 0.5
    ]


def test_promotion_lift_deduplicates_overlaps_and_ignores_invalid_promotions(spark):
    visits = [(0, "a", [1, 2]), (0, "b", [1, 2]), (1, "a", [1, 2]), (1, "b", [9])]
    visits += [
        (2, "a", [1, 2, 5, 6]),
        (2, "b", [3, 4, 5, 6]),
        (3, "a", [3, 4]),
        (3, "b", [9]),
    ]
    promotion_rows = [
        (1, day(0), day(1), 10),
        (2, day(-5), day(0), 10),
        (3, day(2), None, 150),
    ]
    promotion_rows += [
        (1, day(3), day(2), 10),
        (1, None, day(3), 10),
        (2, day(2), day(3), 0),
    ]
    promotion_rows += [(5, day(-1), None, 10)]
    promotions = spark.createDataFrame(
        promotion_rows, ["article_id", "first_day", "last_day", "discount"]
    )
    actual = promotion_lift(
        build_baskets(create_purchases_df(spark, visits)), promotions, 2, 3
    )
    assert collect_sorted_rows(actual) == [
        (2, [1, 2], 3, 1, 3.0),
        (2, [3, 4], 2, 0, None),
    ]
