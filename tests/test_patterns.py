"""Tests comparing condensed, top-k, constrained and covering itemsets with brute-force results."""

from __future__ import annotations

import math
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations, islice, product

import pytest
from pyspark.sql.functions import expr

from cobuy.operators import catalogue, lattice, variants
from cobuy.operators.audit import audit_itemsets, diff_pairs
from cobuy.operators.coverage import select_covering_items
from cobuy.operators.summary import summarize_baskets
from cobuy.operators.top import mine_top_itemsets
from cobuy.plans.limits import WIDE_BASKET_ITEMS
from tests.support import (
    create_baskets_df,
    brute_force_itemsets,
    collect_by_itemset,
    count_subsets,
    create_itemsets_df,
    create_purchases_df,
    generate_baskets,
    collect_sorted_rows,
    settings,
)

BASKETS = generate_baskets(seed=21)
FREQUENT_ITEMSETS = brute_force_itemsets(BASKETS, 4, 7)

ARTICLES_SCHEMA = "article_id BIGINT, category_id BIGINT, article_name STRING, list_price DECIMAL(9,2)"


def test_closed_and_maximal_itemsets_match_brute_force(spark):
    superset_supports = {
        s: [n for t, n in FREQUENT_ITEMSETS.items() if set(s) < set(t)]
        for s in FREQUENT_ITEMSETS
    }
    itemsets_df = create_itemsets_df(spark, FREQUENT_ITEMSETS)
    expected_closed = {
        s: n for s, n in FREQUENT_ITEMSETS.items() if n not in superset_supports[s]
    }
    assert (
        collect_by_itemset(lattice.find_closed_itemsets(itemsets_df)) == expected_closed
    )
    expected_maximal = {
        s: n for s, n in FREQUENT_ITEMSETS.items() if not superset_supports[s]
    }
    assert (
        collect_by_itemset(lattice.find_maximal_itemsets(itemsets_df))
        == expected_maximal
    )


def test_generators_are_minimal_and_imply_their_closure(spark):
    baskets = [[0, 1, 2, 3], [0, 1, 2, 3], [0, 2, 4], [0, 3, 4], [0]]
    frequent_df = create_itemsets_df(spark, brute_force_itemsets(baskets, 2, 4))
    assert collect_by_itemset(
        lattice.find_minimal_generators(frequent_df, len(baskets)), "implies"
    ) == {
        (1,): [0, 2, 3],
        (2,): [0],
        (3,): [0],
        (4,): [0],
        (2, 3): [0, 1],
    }


def test_negative_border_includes_zero_support_itemsets(spark):
    baskets = [[1, 2], [1, 3], [2, 3], [4, 5], [4, 6], [5, 6]] * 2 + [[4, 5, 6]]
    frequent_df = create_itemsets_df(spark, brute_force_itemsets(baskets, 2, 3))
    border_df = lattice.find_negative_border(
        create_baskets_df(spark, baskets), frequent_df
    )
    assert collect_by_itemset(border_df) == {(1, 2, 3): 0, (4, 5, 6): 1}


def test_threshold_sweep_matches_separate_runs(spark):
    items = sorted(item for (item,) in count_subsets(BASKETS, 1))
    expected = []
    for threshold, size in product([3, 6, 999], [1, 2, 3, 4]):
        frequent = {(), *brute_force_itemsets(BASKETS, threshold, size)}
        all_itemsets = combinations(items, size)
        candidates = [
            s for s in all_itemsets if frequent.issuperset(combinations(s, size - 1))
        ]
        expected.append(
            (threshold, size, len(candidates), len(frequent.intersection(candidates)))
        )
    sweep_df = lattice.sweep_thresholds(
        create_baskets_df(spark, BASKETS), [6, 3, 999], 4
    )
    assert collect_sorted_rows(sweep_df) == expected


@pytest.mark.parametrize(
    ("beams", "part"), [((), 64), ((), 2), ((7, 12), 64), ((1000,), 64)]
)
def test_top_itemsets_are_exact_for_any_beam_width_and_wide_basket_limit(
    spark, beams, part
):
    ranked = sorted(
        count_subsets(BASKETS, 4).items(), key=lambda entry: (-entry[1], entry[0])
    )
    expected = [
        (size, rank, list(itemset), support)
        for size in (2, 4)
        for rank, (itemset, support) in enumerate(
            [e for e in ranked if len(e[0]) == size][:7], 1
        )
    ]
    with settings(spark, {WIDE_BASKET_ITEMS.key: str(part)}):
        assert (
            collect_sorted_rows(
                mine_top_itemsets(create_baskets_df(spark, BASKETS), [2, 4], 7, beams)
            )
            == expected
        )


def test_top_itemsets_break_billions_of_ties_without_enumerating_them(spark):
    baskets_df = create_baskets_df(spark, [range(1000), range(1000), [1, 2000]])
    top_df = mine_top_itemsets(baskets_df, [4], 3, beams=[50])
    assert collect_by_itemset(top_df) == dict.fromkeys(
        islice(combinations(range(1000), 4), 3), 2
    )


def test_top_itemsets_include_all_itemsets_when_below_limit(spark, either_plan):
    top_df = mine_top_itemsets(
        create_baskets_df(spark, [[3, 1, 2], [2, 3]]), [2, 4], 10
    )
    assert collect_sorted_rows(top_df) == [
        (2, 1, [2, 3], 2),
        (2, 2, [1, 2], 1),
        (2, 3, [1, 3], 1),
    ]


def test_cohesive_itemsets_match_brute_force(spark, either_plan):
    all_confidence = {
        s: n / max(FREQUENT_ITEMSETS[(item,)] for item in s)
        for s, n in FREQUENT_ITEMSETS.items()
    }
    cohesive_df = variants.mine_cohesive_itemsets(
        create_baskets_df(spark, BASKETS), 4, 0.2
    )
    assert collect_by_itemset(cohesive_df, "all_confidence") == {
        itemset: value
        for itemset, value in all_confidence.items()
        if len(itemset) > 1 and value >= 0.2
    }


def test_multi_buy_patterns_match_brute_force(spark, either_plan):
    rng = random.Random(3)
    baskets = [
        rng.choices([1, 2, 3, 4, None], k=rng.randint(0, 9)) for _ in range(40)
    ] + [None]
    counts = Counter()
    for items in baskets:
        for itemset in count_subsets([items], 3):
            quantity_ranges = (range(1, items.count(item) + 1) for item in itemset)
            counts.update(
                (itemset, quantities) for quantities in product(*quantity_ranges)
            )
    expected = [
        (list(s), list(q), n) for (s, q), n in counts.items() if n >= 3 and max(q) > 1
    ]
    patterns_df = variants.mine_multi_buy_patterns(
        create_baskets_df(spark, baskets), 3, 3
    )
    assert collect_sorted_rows(
        patterns_df, "itemset", "quantities", "support"
    ) == sorted(expected)


def test_itemset_can_meet_min_revenue_when_its_subsets_do_not(spark, either_plan):
    visits = [(0, "a", [1, 2, 2, 3, 4]), (1, "a", [1, 2, 3]), (1, "b", [5])]
    purchases_df = create_purchases_df(spark, visits)
    price = expr("CASE article_id WHEN 1 THEN 2.75 WHEN 2 THEN 1.50 WHEN 3 THEN -9 END")
    high_revenue_df = variants.mine_revenue_itemsets(
        purchases_df.withColumn("price", price), Decimal(10), 3
    )
    assert collect_by_itemset(high_revenue_df, "support", "revenue") == {
        (1, 2): (2, 10),
        (1, 2, 3): (2, 10),
    }


def test_revenue_itemsets_match_brute_force(spark, either_plan):
    visits = [(i, "a", items or ()) for i, items in enumerate(BASKETS)]
    revenues = Counter()
    for _, _, items in visits:
        for itemset in count_subsets([items], 4):
            revenues[itemset] += sum(
                max(0, item) ** 2 * items.count(item) for item in itemset
            )
    price = expr("CAST(article_id * abs(article_id) AS DECIMAL(9, 2))")
    purchases_df = create_purchases_df(spark, visits).withColumn("price", price)
    high_revenue_df = variants.mine_revenue_itemsets(purchases_df, Decimal(1200), 4)
    assert collect_by_itemset(high_revenue_df, "revenue") == {
        s: n for s, n in revenues.items() if n >= 1200
    }


def test_low_price_items_are_pruned_from_wide_high_revenue_basket(spark):
    purchases_df = create_purchases_df(spark, [(0, "a", range(5000))])
    price = expr("if(article_id IN (7, 2500, 4999), 700.00, 1.00)")
    high_revenue_df = variants.mine_revenue_itemsets(
        purchases_df.withColumn("price", price), Decimal(2000), 3
    )
    assert collect_by_itemset(high_revenue_df, "revenue") == {(7, 2500, 4999): 2100}


def test_bundles_span_categories_within_price_limit(spark, either_plan):
    prices = [
        (1, 7, 40),
        (2, 7, 30),
        (3, 8, 30),
        (4, 8, 71),
        (5, None, 1),
        (6, 9, 0),
        (7, 9, None),
    ]
    rows = [
        (a, c, "", None if price is None else Decimal(price)) for a, c, price in prices
    ]
    articles_df = spark.createDataFrame(rows, ARTICLES_SCHEMA)
    baskets_df = create_baskets_df(spark, [range(9)] * 2)
    bundles_df = catalogue.affordable_bundles(baskets_df, articles_df, 2, Decimal(100))
    assert collect_by_itemset(bundles_df, "list_total") == {
        (1, 3): 70,
        (2, 3): 60,
        (1, 2, 3): 100,
    }


def test_labelling_does_not_add_or_drop_itemsets(spark):
    rows = [
        (9, 1, "Top", Decimal(3)),
        (10, 1, " Belt, red", Decimal(4)),
        (11, 1, None, None),
    ]
    itemsets_df = create_itemsets_df(spark, [(9, 10), (9, 11), (1, 10)])
    labelled_df = catalogue.label_itemsets(
        itemsets_df, spark.createDataFrame(rows, ARTICLES_SCHEMA)
    )
    assert collect_by_itemset(labelled_df, "names", "list_total") == {
        (9, 10): ("Top +  Belt, red", 7),
        (9, 11): ("Top + ?", None),
        (1, 10): ("? +  Belt, red", None),
    }


def test_hierarchy_handles_cycles_missing_parents_and_id_collisions(spark, either_plan):
    category_parents = {1: 2, 2: 3, 3: 77, 4: 5, 5: 6, 6: 5, 7: 7, 8: None}
    article_categories = {1: 1, 2: 2, 3: 4, 4: 7, 5: 99, 6: None, 7: 8}

    def get_category_and_ancestors(category):
        visited = set()
        while category in category_parents and ("c", category) not in visited:
            visited.add(("c", category))
            category = category_parents[category]
        return visited

    def get_ancestors(node):
        return get_category_and_ancestors(
            (category_parents if node[0] == "c" else article_categories).get(node[1])
        ) - {node}

    rng = random.Random(5)
    visits = [(i, "a", rng.sample(range(1, 9), 3)) for i in range(25)]
    article_baskets = (
        {("a", article) for article in articles} for _, _, articles in visits
    )
    extended_baskets = [
        nodes.union(*map(get_ancestors, nodes)) for nodes in article_baskets
    ]
    expected = [
        (
            len(nodes),
            *(
                [n for node_type, n in nodes if node_type == target_type]
                for target_type in "ca"
            ),
            support,
        )
        for nodes, support in brute_force_itemsets(extended_baskets, 3, 3).items()
        if not any(get_ancestors(node) & set(nodes) for node in nodes)
    ]
    itemsets_df = catalogue.hierarchy_itemsets(
        create_purchases_df(spark, visits),
        spark.createDataFrame(
            article_categories.items(), "article_id BIGINT, category_id BIGINT"
        ),
        spark.createDataFrame(
            category_parents.items(), "category_id BIGINT, parent_id BIGINT"
        ),
        min_count=3,
        max_size=3,
    )
    assert collect_sorted_rows(itemsets_df) == sorted(expected)


def test_audit_reports_each_violation_type(spark):
    itemset_supports = [([1], 9), ([2], 3), ([2], 4), ([3], 9), ([3], 9)]
    itemset_supports += [([1, 2], 5), ([1, 3], 9), ([1, 4], 2)]
    rows = [(len(itemset), itemset, support) for itemset, support in itemset_supports]
    violations_df = audit_itemsets(
        spark.createDataFrame(rows, ["k", "itemset", "support"])
    )
    assert collect_by_itemset(
        violations_df, "support", "missing_subsets", "weaker_subsets", "conflicting"
    ) == {
        (2,): (4, 0, 0, True),
        (1, 2): (5, 0, 1, False),
        (1, 4): (2, 1, 0, False),
    }


def test_diff_recomputes_support_for_pairs_no_longer_frequent(spark):
    baskets_df = create_baskets_df(spark, [[1, 2, 3], [1, 2], [4, 5], [5, 4]])
    saved_df = create_itemsets_df(spark, {(1, 2): 7, (1, 3): 6, (8, 9): 5})
    assert collect_by_itemset(
        diff_pairs(baskets_df, saved_df, 2), "saved_support", "support", "change"
    ) == {
        (1, 2): (7, 2, "kept"),
        (1, 3): (6, 1, "gone"),
        (8, 9): (5, 0, "gone"),
        (4, 5): (None, 2, "new"),
    }


@pytest.mark.parametrize("shortlist", [1, 3, 100])
def test_covering_items_match_naive_greedy_selection(spark, shortlist):
    uncovered, expected = BASKETS, []
    while gains := count_subsets(uncovered, 1):
        (item,), gain = min(gains.items(), key=lambda entry: (-entry[1], entry[0]))
        uncovered = [items for items in uncovered if item not in (items or ())]
        expected.append((len(expected) + 1, item, gain, len(BASKETS) - len(uncovered)))
    assert (
        collect_sorted_rows(
            select_covering_items(create_baskets_df(spark, BASKETS), 20, shortlist)
        )
        == expected
    )


@pytest.mark.parametrize("min_bits", [0, 10, 1000])
def test_summary_matches_sequential_greedy_selection(spark, min_bits):
    total_item_count = count_subsets(BASKETS, 1).total()
    uncovered, expected = [set(items or ()) for items in BASKETS], {}

    def score_candidate(itemset):
        usage = sum(set(itemset) <= items for items in uncovered)
        singleton_bits = sum(
            math.log2(total_item_count / FREQUENT_ITEMSETS[(item,)]) for item in itemset
        )
        bits_saved = usage and (usage - 1) * (
            singleton_bits - math.log2(total_item_count / usage)
        )
        return -bits_saved, itemset, usage

    while True:
        neg_bits_saved, itemset, usage = min(
            score_candidate(s)
            for s, n in FREQUENT_ITEMSETS.items()
            if len(s) > 1 and n >= 7
        )
        if -neg_bits_saved <= min_bits:
            break
        expected[itemset] = (len(expected) + 1, usage, pytest.approx(-neg_bits_saved))
        selected = set(itemset)
        uncovered = [
            items - selected if selected <= items else items for items in uncovered
        ]
    summary_df = summarize_baskets(create_baskets_df(spark, BASKETS), 7, min_bits)
    assert collect_by_itemset(summary_df, "rank", "usage", "bits_saved") == expected


def test_summary_recovers_all_synthetic_bundles(spark):
    bundles = [(start, start + 1, start + 2) for start in range(0, 360, 3)]
    summary_df = summarize_baskets(
        create_baskets_df(spark, bundles * 10), 5, min_bits=50
    )
    assert collect_by_itemset(summary_df, "usage") == dict.fromkeys(bundles, 10)
