"""Tests for association rules, pair statistics and the recommendations derived from them."""

from __future__ import annotations

import math
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from cobuy.operators import affinity, recommend, rules
from cobuy.operators.baskets import build_baskets
from tests.support import (
    create_baskets_df,
    brute_force_itemsets,
    collect_by_itemset,
    count_subsets,
    day,
    create_itemsets_df,
    create_purchases_df,
    generate_baskets,
    collect_sorted_rows,
)

BASKETS = generate_baskets(seed=31)
FREQUENT_ITEMSETS = brute_force_itemsets(BASKETS, 3, 4)
BASKET_COUNT = len(BASKETS)


def enumerate_proper_subsets(itemset: tuple) -> list[tuple]:
    return [
        subset for size in range(len(itemset)) for subset in combinations(itemset, size)
    ]


def confidence(antecedent: tuple, *consequent: int) -> float:
    return FREQUENT_ITEMSETS[
        tuple(sorted(antecedent + consequent))
    ] / FREQUENT_ITEMSETS.get(antecedent, BASKET_COUNT)


def test_association_rules_match_brute_force(spark, either_plan):
    expected = {}
    for itemset, support in FREQUENT_ITEMSETS.items():
        for antecedent in enumerate_proper_subsets(itemset)[1:]:
            consequent = tuple(item for item in itemset if item not in antecedent)
            rule_confidence = confidence(antecedent, *consequent)
            base_rate = FREQUENT_ITEMSETS[consequent] / BASKET_COUNT
            conviction = (
                (1 - base_rate) / (1 - rule_confidence) if rule_confidence < 1 else None
            )
            if rule_confidence >= 0.5:
                expected[antecedent, consequent] = pytest.approx(
                    (support, rule_confidence, rule_confidence / base_rate, conviction)
                )
    rows = rules.association_rules(
        create_itemsets_df(spark, FREQUENT_ITEMSETS), BASKET_COUNT, 0.5
    ).collect()
    assert {(tuple(row[0]), tuple(row[1])): tuple(row[2:]) for row in rows} == expected


def test_productive_rules_have_higher_confidence_than_all_subrules(spark, either_plan):
    expected = []
    for itemset, support in FREQUENT_ITEMSETS.items():
        for consequent in itemset if len(itemset) > 1 else ():
            antecedent = tuple(item for item in itemset if item != consequent)
            max_subrule_confidence = max(
                confidence(subset, consequent)
                for subset in enumerate_proper_subsets(antecedent)
            )
            if confidence(antecedent, consequent) > max_subrule_confidence:
                expected.append(
                    (
                        list(antecedent),
                        consequent,
                        support,
                        confidence(antecedent, consequent),
                        max_subrule_confidence,
                    )
                )
    rules_df = rules.find_productive_rules(
        create_itemsets_df(spark, FREQUENT_ITEMSETS), BASKET_COUNT
    )
    assert collect_sorted_rows(rules_df) == sorted(expected)


def test_holdout_baskets_are_used_only_for_rule_validation(spark):
    train_visits = [(0, "a", [1, 2]), (1, "a", [1, 2]), (2, "a", [1])]
    holdout_visits = [(9, "a", [1, 3]), (9, "b", [1, 3]), (9, "c", [1, 3])]
    baskets_df = build_baskets(
        create_purchases_df(spark, train_visits + holdout_visits)
    )
    validated_df = rules.validate_rules(
        baskets_df, col("purchase_date") >= day(9), 2, 0.5, 3
    )
    assert collect_sorted_rows(validated_df) == [
        ([1], 2, 2, 2 / 3, 0, 0.0),
        ([2], 1, 2, 1.0, 0, None),
    ]


def test_basket_completion_suggests_consequents_of_matching_rules(spark, either_plan):
    rules_df = rules.generate_single_item_rules(
        create_itemsets_df(spark, FREQUENT_ITEMSETS), 0.6
    )
    collected_rules = [
        (set(row.antecedent), row.consequent) for row in rules_df.collect()
    ]
    basket_sets = [set(items or ()) - {None} for items in BASKETS]
    expected = [
        (
            "same",
            sorted(items),
            sorted(
                {item for antecedent, item in collected_rules if antecedent <= items}
                - items
            ),
        )
        for items in basket_sets
    ]
    assert collect_sorted_rows(
        rules.complete_baskets(create_baskets_df(spark, BASKETS), rules_df)
    ) == sorted(expected)


def test_only_positively_associated_pairs_are_significant(spark):
    baskets_df = create_baskets_df(spark, [[1, 2, 3]] * 10 + [[3, 4]] * 10)
    significant_df = affinity.filter_significant_pairs(
        affinity.pair_statistics(baskets_df, 5), 10.83
    )
    assert collect_sorted_rows(significant_df) == [
        ([1, 2], 10, 2.0, pytest.approx(40 * math.log(2)))
    ]


def test_pair_statistics_do_not_overflow_on_large_counts(spark):
    rows = [(1, 2, 3 * 10**10 - delta, 10**11, 10**11, 10**12) for delta in (0, 1)]
    pairs_df = spark.createDataFrame(
        rows, ["item", "partner", *affinity.PAIR_COUNT_COLUMNS]
    )
    assert collect_sorted_rows(affinity.filter_pairs_by_lift(pairs_df, 3)) == rows[:1]
    assert affinity.filter_significant_pairs(pairs_df, 10.83).count() == 2


@pytest.mark.parametrize("min_expected", [1, 3])
def test_negative_associations_include_zero_support_pairs(
    spark, either_plan, min_expected
):
    baskets = BASKETS + [[100]] * 30
    counts = count_subsets(baskets, 2)
    expected = {}
    for first, second in combinations(sorted(count_subsets(baskets, 1)), 2):
        expected_support = counts[first] * counts[second] / len(baskets)
        if expected_support >= max(min_expected, 2 * counts[first + second]):
            expected[first + second] = (counts[first + second], expected_support)
    negative_pairs_df = affinity.find_negatively_associated_pairs(
        create_baskets_df(spark, baskets), min_expected
    )
    assert collect_by_itemset(negative_pairs_df, "support", "expected") == expected


def test_companion_lists_rank_by_similarity_over_popularity(spark):
    baskets_df = create_baskets_df(spark, [[0, 1, 2]] * 2 + [[0, 1]] + [[0]] * 9)
    companions_df = recommend.build_companion_lists(
        affinity.pair_statistics(baskets_df, 2), length=1
    )
    assert collect_sorted_rows(companions_df) == [
        (0, 1, 1, 3, 3 / 12),
        (1, 1, 2, 2, 2 / 3),
        (2, 1, 1, 2, 2 / 3),
    ]


def test_substitutes_share_category_and_companion_but_do_not_cooccur(
    spark, either_plan
):
    baskets = (
        [[1, 10]] * 3 + [[1, 11, 12]] * 2 + [[1, 13, 14]] * 2 + [[1]] + [[2], None] * 5
    )
    article_categories = [(10, 7), (11, 7), (12, 7), (13, 8), (14, None)]
    articles_df = spark.createDataFrame(
        article_categories, "article_id BIGINT, category_id BIGINT"
    )
    substitutes_df = recommend.build_substitute_lists(
        create_baskets_df(spark, baskets), articles_df, 2, 0.1, length=5
    )
    expected_rankings = [(10, 1, 11), (10, 2, 12), (11, 1, 10), (12, 1, 10)]
    assert collect_sorted_rows(substitutes_df) == [
        (*ranking, 1, 0.25) for ranking in expected_rankings
    ]


def test_backtest_includes_trials_without_recommendations(spark, either_plan):
    recommendations_df = spark.createDataFrame(
        [(1, 1, 9), (1, 2, 2), (1, 3, 3)], ["item", "rank", "partner"]
    )
    holdout_df = create_baskets_df(spark, [[1, 2, 3], [1, 9], [1], None])
    assert collect_sorted_rows(
        recommend.backtest_lists(recommendations_df, holdout_df, 4)
    ) == [
        (1, 5, 1, 1 / 5),
        (2, 5, 2, 1.5 / 5),
        (3, 5, 2, 2 / 5),
        (4, 5, 2, 2 / 5),
    ]
    assert collect_sorted_rows(
        recommend.backtest_lists(recommendations_df, holdout_df.limit(0), 1)
    ) == [(1, 0, 0, None)]


def test_recommendations_exclude_purchased_items_and_report_source_item(
    spark, either_plan
):
    visits = [(0, "a", [1, 2, 3]), (1, "a", [1, 2, 3]), (0, "b", [2]), (5, "b", [1])]
    purchases_df = create_purchases_df(spark, visits)
    pairs_df = affinity.pair_statistics(build_baskets(purchases_df), 2)
    recommendations_df = recommend.recommend_from_pairs(purchases_df, pairs_df, 0.1, 5)
    assert collect_sorted_rows(recommendations_df) == [("b", 1, 3, 2 / 3, 1)]
