"""Tests that expensive analyses limit shuffled data without changing their results."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofmonth, lit

from cobuy.learning.clusters import cluster_baskets
from cobuy.learning.themes import fit_topic_model
from cobuy.operators import journeys
from cobuy.operators.affinity import pair_statistics
from cobuy.operators.baskets import normalize_baskets, build_baskets
from cobuy.operators.catalogue import hierarchy_itemsets
from cobuy.operators.estimates import combine_reach, monthly_reach
from cobuy.operators.growth import mine, mine_item_rows
from cobuy.operators.lookalikes import find_lookalike_customers
from cobuy.operators.matching import ItemsetIndex
from cobuy.operators.promotions import promotion_lift
from cobuy.operators.recommend import recommend_from_pairs
from cobuy.operators.segments import mine_contrast_itemsets
from cobuy.operators.summary import summarize_baskets
from cobuy.operators.warehouses import assign_warehouses
from cobuy.plans.limits import BROADCAST_ROWS, EXPANSION_ROWS, WIDE_BASKET_ITEMS
from cobuy.sources.store import TableStore
from cobuy.streaming import pairs
from cobuy.streaming.replay import replay_rows
from tests.support import (
    create_baskets_df,
    group_visits_into_baskets,
    brute_force_itemsets,
    collect_by_itemset,
    day,
    create_itemsets_df,
    create_purchases_df,
    generate_baskets,
    collect_sorted_rows,
    settings,
)

_RNG = random.Random(83)
VISITS = [
    (_RNG.randrange(8), f"c{n % 40}", [0, *_RNG.sample(range(n % 20, n % 20 + 5), 3)])
    for n in range(140)
]
BASKETS = group_visits_into_baskets(VISITS)

NO_BROADCAST = {BROADCAST_ROWS.key: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}

# Split histories with more than 16 purchases and limit each task to a few rows.
SMALL_TASKS = {WIDE_BASKET_ITEMS.key: "1", EXPANSION_ROWS.key: "30"}

# Too small to broadcast the items and itemsets, but fits a heavily loaded Bloom filter of them.
SMALL_BROADCAST = {**NO_BROADCAST, BROADCAST_ROWS.key: "14"}


class ShuffleRecorder:
    """Record the input columns of each shuffle in staged or collected query plans."""

    def __init__(self, capsys: pytest.CaptureFixture) -> None:
        self._capsys, self._plans = capsys, ""

    def collect(self, df: DataFrame) -> list[tuple]:
        df.explain("formatted")
        return collect_sorted_rows(df)

    def carrying(self, *columns: str) -> int:
        """Count the shuffles whose input includes all the given columns."""
        self._plans += self._capsys.readouterr().out
        exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", self._plans)
        assert exchange_inputs
        return sum(
            set(columns) <= set(re.findall(r"(\w+)#", input_columns))
            for input_columns in exchange_inputs
        )


@pytest.fixture
def shuffles(spark, capsys, monkeypatch) -> ShuffleRecorder:
    df_class = type(spark.range(0))
    original_observe = df_class.observe

    def explain_and_observe(df, *args):
        df.explain("formatted")
        return original_observe(df, *args)

    monkeypatch.setattr(df_class, "observe", explain_and_observe)
    return ShuffleRecorder(capsys)


@pytest.fixture
def purchases(spark) -> DataFrame:
    return create_purchases_df(spark, VISITS)


@pytest.mark.parametrize("task_rows", [2000, EXPANSION_ROWS.default])
def test_long_histories_are_mined_in_chunks_without_shuffling_pairs(
    spark, shuffles, task_rows
):
    rng = random.Random(5)
    histories = [
        rng.sample(range(45), width) for width in [45, 40, 36, 33, 30, *[6] * 60]
    ]
    purchases = create_purchases_df(
        spark, [(0, f"c{n}", items + items[:2]) for n, items in enumerate(histories)]
    )
    with settings(spark, {**SMALL_TASKS, EXPANSION_ROWS.key: str(task_rows)}):
        itemsets = mine_item_rows(
            purchases.selectExpr("customer_id AS holder", "article_id AS item"), 4, 3
        )
        assert collect_by_itemset(itemsets) == brute_force_itemsets(histories, 4, 3)
    assert not shuffles.carrying("_item_1", "_item_2")


def test_sequential_patterns_avoid_joining_customers_to_dates(spark, shuffles):
    history = [(-700_000, [1]), (0, [2]), (1, [1]), (2, [1, 2]), (2_000_000, [3])]
    visits = [
        (day_offset, customer, items)
        for customer in "ab"
        for day_offset, items in history
    ]
    with settings(spark, NO_BROADCAST):
        actual = shuffles.collect(
            journeys.mine_sequential_patterns(create_purchases_df(spark, visits), 2, 2)
        )
    assert actual == [
        ([[first], [second]], 2) for first in (1, 2) for second in (1, 2, 3)
    ]
    assert not shuffles.carrying("holder", "itemset")


def test_same_day_customers_are_counted_without_rematching_visits(purchases, shuffles):
    actual = shuffles.collect(journeys.history_itemsets(purchases, 4, 3))
    assert actual and not shuffles.carrying("customer_id", "itemset")
    for _, itemset, _, same_day_count in actual:
        assert same_day_count == len(
            {
                customer
                for (_, customer), items in BASKETS.items()
                if items >= set(itemset)
            }
        )


def test_topic_model_does_not_shuffle_vector_per_basket_item(spark, shuffles):
    with settings(spark, NO_BROADCAST):
        model = fit_topic_model(create_baskets_df(spark, BASKETS.values()), 3, passes=1)
        assert len(shuffles.collect(model.baskets)) == len(BASKETS)
    assert not shuffles.carrying("_basket", "uses")
    assert (
        shuffles.carrying("_basket", "item") + shuffles.carrying("basket", "item") == 1
    )


def test_repeat_purchases_do_not_shuffle_partial_matches(spark, purchases, shuffles):
    with settings(spark, SMALL_BROADCAST):
        actual = shuffles.collect(journeys.repeat_purchases(purchases, 5, 3))
    assert not shuffles.carrying("_path", "_rest") + shuffles.carrying(
        "_basket", "_item_2"
    )
    assert actual and actual == collect_sorted_rows(
        journeys.repeat_purchases(purchases, 5, 3)
    )


def test_bloom_filtered_index_is_exact_for_int_items_and_preserves_fingerprint(spark):
    expected = brute_force_itemsets(BASKETS.values(), 5, 3)
    itemsets = create_itemsets_df(spark, expected)
    with settings(spark, SMALL_BROADCAST):
        index = ItemsetIndex(itemsets)
        assert (
            collect_by_itemset(
                index.count(create_baskets_df(spark, BASKETS.values(), "INT"))
            )
            == expected
        )
    assert index.fingerprint == ItemsetIndex(itemsets).fingerprint


def test_lookalikes_do_not_shuffle_customer_id_per_article(spark, shuffles):
    articles_by_customer = {
        "a": range(40),
        "b": range(5, 45),
        "c": range(6),
        "d": range(5),
        "e": range(50, 90),
    }
    purchases = create_purchases_df(
        spark, [(0, *entry) for entry in articles_by_customer.items()]
    )
    with settings(spark, SMALL_TASKS):
        actual = shuffles.collect(
            find_lookalike_customers(purchases, 5, Fraction(1, 2))
        )
    assert actual == [("a", "b", 35, 35 / 45), ("c", "d", 5, 5 / 6)]
    assert not shuffles.carrying("customer_id", "article_id")


def test_trip_itemsets_do_not_shuffle_customer_id_per_article(spark, shuffles):
    visits = [
        (0, "a", [1]),
        (3, "a", [2, 1]),
        (6, "a", [3]),
        (10, "a", [1, 3]),
        (8, "b", [2]),
    ]
    with settings(spark, NO_BROADCAST):
        actual = shuffles.collect(
            journeys.trip_itemsets(create_purchases_df(spark, visits), 3, 2, 3)
        )
    assert actual == [(1, [1], 2), (1, [2], 2), (1, [3], 2), (2, [1, 3], 2)]
    assert not shuffles.carrying("customer_id", "article_id")


def test_hierarchy_is_joined_to_distinct_baskets_instead_of_purchases(spark, shuffles):
    purchases = create_purchases_df(
        spark, [(0, "a", [1, 2]), (0, "b", [1, 2, 2]), (0, "c", [1, 3])]
    )
    articles = spark.range(2, 4).selectExpr("id AS article_id", "7L AS category_id")
    categories = spark.range(1).selectExpr(
        "7L AS category_id", "bigint(NULL) AS parent_id"
    )
    with settings(spark, NO_BROADCAST):
        actual = shuffles.collect(
            hierarchy_itemsets(purchases, articles, categories, 3, 2)
        )
    assert actual == [(1, [], [1], 3), (1, [7], [], 3), (2, [7], [1], 3)]
    assert not shuffles.carrying("customer_id", "article_id")


@pytest.mark.parametrize(
    "limits", [{}, {BROADCAST_ROWS.key: "20"}], ids=["broadcast", "filter"]
)
def test_hierarchy_triples_are_counted_without_regrouping_pairs(
    spark, shuffles, limits
):
    visits = [(0, "a", range(9)), (0, "b", range(9)), (0, "c", [0, 1, 2, 50])]
    articles = spark.range(9).selectExpr("id AS article_id", "id AS category_id")
    categories = spark.range(9).selectExpr(
        "id AS category_id", "bigint(NULL) AS parent_id"
    )
    with settings(spark, limits):
        itemsets = hierarchy_itemsets(
            create_purchases_df(spark, visits), articles, categories, 2, 3
        )
        actual = shuffles.collect(itemsets.filter("k = 3"))
    # Choose 3 of 9 articles, each represented by either its article ID or its category ID.
    assert Counter(support for *_, support in actual) == {3: 8, 2: 83 * 8}
    assert not shuffles.carrying("_basket", "_item_1")


@pytest.mark.parametrize(
    ("max_size", "limits"),
    [
        (3, {WIDE_BASKET_ITEMS.key: "5", EXPANSION_ROWS.key: "900"}),
        (3, {WIDE_BASKET_ITEMS.key: "3", EXPANSION_ROWS.key: "200"}),
        (4, {**SMALL_BROADCAST, WIDE_BASKET_ITEMS.key: "6", EXPANSION_ROWS.key: "100"}),
        (3, {**NO_BROADCAST, EXPANSION_ROWS.key: "900"}),
    ],
    ids=["few_wide", "mostly_wide", "filter", "no_broadcast"],
)
def test_dense_mining_equals_brute_force(spark, max_size, limits):
    baskets = generate_baskets(seed=7)
    baskets_df = normalize_baskets(create_baskets_df(spark, baskets)).withColumn(
        "paid", lit(5)
    )
    with settings(spark, limits):
        result = mine(
            baskets_df, 3, max_size, by=["basket_id"], sums=["paid"], dense=True
        )
    assert collect_by_itemset(result.itemsets, "support", "paid") == {
        itemset: (support, 5 * support)
        for itemset, support in brute_force_itemsets(baskets, 3, max_size).items()
    }


def test_hierarchy_itemsets_ignore_null_keys_and_duplicates(spark):
    large_id = 2**62
    visits = [
        (0, "a", [-1, large_id, large_id, None]),
        (0, "", [-1, large_id]),
        (0, None, [-1, large_id]),
    ] * 2
    article_rows = [(large_id, large_id), (-1, None), (None, large_id)]
    articles = spark.createDataFrame(
        article_rows, "article_id BIGINT, category_id BIGINT"
    )
    categories = spark.range(2).selectExpr(
        f"{large_id} AS category_id", "bigint(NULL) AS parent_id"
    )
    itemsets = hierarchy_itemsets(
        create_purchases_df(spark, visits), articles, categories, 2, 3
    )
    assert collect_sorted_rows(itemsets) == [
        (1, [], [-1], 2),
        (1, [], [large_id], 2),
        (1, [large_id], [], 2),
        (2, [], [-1, large_id], 2),
        (2, [large_id], [-1], 2),
    ]
    empty_purchases = create_purchases_df(spark, [])
    assert not collect_sorted_rows(
        hierarchy_itemsets(empty_purchases, articles, categories.limit(0), 2, 3)
    )


def test_pair_alerts_accumulate_support_and_shuffle_each_batch_once(
    spark, shuffles, tmp_path
):
    batches = [
        [(n, customer, [1, 2]) for customer in "ab"] + [(n, "c", range(5, 9))]
        for n in range(2)
    ]
    job = partial(pairs.alert_on_frequent_pairs, output=str(tmp_path), min_count=4)
    replay_rows([create_purchases_df(spark, visits) for visits in batches], job)
    assert collect_sorted_rows(
        TableStore(spark, tmp_path).read(pairs.ALERTS_TABLE), "itemset"
    ) == [([1, 2],)]
    assert shuffles.carrying("customer_id", "article_id") == len(batches)


def test_trend_tracking_aggregates_only_candidate_pairs(spark, tmp_path, monkeypatch):
    def select_candidates_spy(*args):
        candidate_rows = original_select(*args)
        aggregated_pairs.update(collect_sorted_rows(candidate_rows, "first", "second"))
        return candidate_rows

    aggregated_pairs = set()
    original_select = pairs._rows_of_contenders
    monkeypatch.setattr(pairs, "_rows_of_contenders", select_candidates_spy)
    batches = [
        [(0, customer, [1, 2]) for customer in ids] + [(0, ids, range(5, 9))]
        for ids in ("ab", "cd")
    ]
    job = partial(
        pairs.track_trending_pairs, output=str(tmp_path), half_life_days=9, min_score=4
    )
    replay_rows([create_purchases_df(spark, visits) for visits in batches], job)
    trending = TableStore(spark, tmp_path).read(pairs.TRENDING_TABLE)
    assert collect_sorted_rows(trending, "first", "second", "score") == [(1, 2, 4.0)]
    assert aggregated_pairs == {(1, 2)}


def test_reach_aggregates_matches_before_shuffling(spark, purchases, shuffles):
    supports = brute_force_itemsets(BASKETS.values(), 5, 3)
    with settings(spark, SMALL_BROADCAST):
        monthly = monthly_reach(
            build_baskets(purchases), create_itemsets_df(spark, supports)
        )
        actual = shuffles.collect(combine_reach(monthly))
    assert not shuffles.carrying("buyer", "_path") + shuffles.carrying(
        "buyer", "itemset"
    )
    assert {tuple(itemset): support for _, itemset, support, _ in actual} == supports
    for _, itemset, _, customer_count in actual:
        assert customer_count == len(
            {
                customer
                for (_, customer), items in BASKETS.items()
                if items >= set(itemset)
            }
        )


def test_basket_summary_shuffles_cover_assignments_once_per_selection(spark, shuffles):
    baskets = create_baskets_df(spark, [[1, 2, 3]] * 9 + [[4, 5]] * 6)
    actual = shuffles.collect(summarize_baskets(baskets, 3).select("itemset", "usage"))
    assert actual == [([1, 2, 3], 9), ([4, 5], 6)]
    assert shuffles.carrying("basket", "item", "itemset") == 1


def test_warehouse_assignment_does_not_regroup_baskets_per_iteration(spark, shuffles):
    with settings(spark, NO_BROADCAST):
        assign_warehouses(
            create_baskets_df(spark, BASKETS.values()), 2, Fraction("0.6"), sweeps=2
        )
    assert shuffles.carrying("basket", "item") == 1


def test_cluster_distances_are_computed_without_shuffling_category_vectors(
    spark, purchases, shuffles
):
    articles = spark.range(30).selectExpr("id AS article_id", "id % 3 AS category_id")
    assert len(shuffles.collect(cluster_baskets(purchases, articles, 2))) == len(
        BASKETS
    )
    assert not shuffles.carrying("items", "category_id")
    assert not shuffles.carrying("customer_id", "article_id")


def test_pair_recommendations_are_shuffled_without_customer_id(spark, shuffles):
    visits = [
        (0, "a", [1, 2]),
        (0, "b", [1, 2]),
        (0, "c", [1]),
        (0, "d", [1, *range(10, 50)]),
    ]
    purchases = create_purchases_df(spark, visits)
    statistics = pair_statistics(build_baskets(purchases), 2)
    with settings(spark, SMALL_TASKS):
        actual = shuffles.collect(recommend_from_pairs(purchases, statistics, 0.1, 3))
    assert actual == [("c", 1, 2, 0.5, 1), ("d", 1, 2, 0.5, 1)]
    assert not shuffles.carrying("customer_id", "partner")


def test_promotion_lift_does_not_shuffle_partial_matches(spark, purchases, shuffles):
    promotion_columns = {
        "first_day": lit(day(2)),
        "last_day": lit(day(4)),
        "discount": lit(10),
    }
    promotions = spark.range(1, 20, 3).toDF("article_id").withColumns(promotion_columns)
    compute_lift = partial(
        promotion_lift, build_baskets(purchases, dedupe=True), promotions, 5, 3
    )
    with settings(spark, SMALL_BROADCAST):
        actual = shuffles.collect(compute_lift())
    assert not shuffles.carrying("_path", "_rest") + shuffles.carrying(
        "_basket", "_item_2"
    )
    assert actual and actual == collect_sorted_rows(compute_lift())


def test_next_visit_rules_prune_visits_without_shuffling_articles(
    spark, purchases, shuffles
):
    with settings(spark, SMALL_BROADCAST):
        actual = shuffles.collect(journeys.next_visit_rules(purchases, 4))
    assert not shuffles.carrying("_basket", "_item_1")
    assert actual and actual == collect_sorted_rows(
        journeys.next_visit_rules(purchases, 4)
    )


def test_contrast_mining_does_not_shuffle_partial_matches(spark, purchases, shuffles):
    baskets = build_baskets(purchases).withColumn(
        "shop", dayofmonth("purchase_date") % 2
    )
    with settings(spark, SMALL_BROADCAST):
        actual = shuffles.collect(mine_contrast_itemsets(baskets, "shop", 4, 3, 2))
    assert not shuffles.carrying("_path", "_rest") + shuffles.carrying(
        "_basket", "_item_2"
    )
    assert actual and actual == collect_sorted_rows(
        mine_contrast_itemsets(baskets, "shop", 4, 3, 2)
    )


@pytest.mark.parametrize("limits", [{}, SMALL_BROADCAST], ids=["broadcast", "filtered"])
def test_promotion_lift_does_not_shuffle_row_per_promotion_day(spark, shuffles, limits):
    day_offsets = [-19_724, -19_723, -12, -11, 52, 53, 54, 400]
    visits = [
        (day_offsets[day_index], customer, items)
        for day_index, customer, items in VISITS
    ]
    periods = [
        (-11, 52),
        (53, None),
        (-30_000, -19_724),
        (-12, -11),
        (54, 53),
        (60, 300),
        (52, 53),
    ]
    promotion_rows = [(1 + n % 20, *periods[n % 7]) for n in range(26)] + [
        (9, -30_000, None)
    ]
    baskets = group_visits_into_baskets(visits)
    expected = []
    for itemset, support in brute_force_itemsets(baskets.values(), 5, 3).items():
        itemset_periods = [
            (start, end or 400)
            for article, start, end in promotion_rows
            if article in itemset
        ]
        promo_baskets = [
            items
            for (day_offset, _), items in baskets.items()
            if any(start <= day_offset <= end for start, end in itemset_periods)
        ]
        promo_support = sum(items >= set(itemset) for items in promo_baskets)
        numerator = promo_support * (len(baskets) - len(promo_baskets))
        denominator = (support - promo_support) * len(promo_baskets)
        if len(itemset) > 1 and numerator > denominator:
            lift = numerator / denominator if denominator else None
            expected.append(
                (
                    len(itemset),
                    list(itemset),
                    promo_support,
                    support - promo_support,
                    lift,
                )
            )
    promotions = spark.createDataFrame(
        [
            (article, day(start), end and day(end), 10)
            for article, start, end in promotion_rows
        ],
        ["article_id", "first_day", "last_day", "discount"],
    )
    baskets_df = build_baskets(create_purchases_df(spark, visits), dedupe=True)
    with settings(spark, limits):
        actual = shuffles.collect(promotion_lift(baskets_df, promotions, 5, 3))
    assert actual and actual == sorted(expected)
    assert not shuffles.carrying("article_id", "day")
    assert shuffles.carrying("itemset", "day") == (1 if limits else 0)


@pytest.mark.parametrize(
    "kind, low, high",
    [
        ("bigint", 0, 2**63 - 1),
        ("bigint", -(2**63), 2**63 - 1),
        ("int", -(2**31), 2**31 - 1),
        ("string", "1", "2"),
    ],
)
def test_next_visit_rules_shuffle_customer_id_only_twice(
    spark, shuffles, kind, low, high
):
    history = [(0, [int(high)]), (2, [int(low), int(high)]), (7, [int(low)])]
    visits = [
        (day_offset, customer, items)
        for customer in "ab"
        for day_offset, items in history
    ]
    purchases = create_purchases_df(spark, visits).withColumn(
        "article_id", col("article_id").cast(kind)
    )
    with settings(spark, NO_BROADCAST):
        rules = journeys.next_visit_rules(purchases, 2)
        actual = shuffles.collect(rules)
    assert actual == [
        (low, low, 2, 1.0, 5.0),
        (high, low, 4, 1.0, 3.5),
        (high, high, 2, 0.5, 2.0),
    ]
    assert rules.dtypes[:2] == [("from_article", kind), ("to_article", kind)]
    assert shuffles.carrying("customer_id") == 2


def test_wide_visits_are_looked_up_by_visit_id(spark, shuffles):
    history = [(0, [1]), (1, [2]), (3, range(20)), (6, range(17)), (10, [3])]
    purchases = create_purchases_df(
        spark,
        [
            (day_offset, customer, items)
            for customer in "ab"
            for day_offset, items in history
        ],
    )
    with settings(spark, {**NO_BROADCAST, WIDE_BASKET_ITEMS.key: "1"}):
        actual = shuffles.collect(journeys.next_visit_rules(purchases, 2))
    assert shuffles.carrying("customer_id") == 2 and shuffles.carrying("visit", "_wide")
    assert sum(support for _, _, support, *_ in actual) == 2 * (1 + 20 + 20 * 17 + 17)
    assert actual == collect_sorted_rows(journeys.next_visit_rules(purchases, 2))


@pytest.mark.parametrize("shops", [2, 3, 4])
def test_contrast_mining_avoids_rematching_baskets_for_few_segments(
    spark, purchases, shuffles, shops
):
    total_supports = brute_force_itemsets(BASKETS.values(), 1, 3)
    expected = []
    for shop in range(shops):
        shop_baskets = [
            items
            for (day_offset, _), items in BASKETS.items()
            if (day_offset + 1) % shops == shop
        ]
        for itemset, support in brute_force_itemsets(shop_baskets, 4, 3).items():
            other_support = total_supports[itemset] - support
            numerator = support * (len(BASKETS) - len(shop_baskets))
            denominator = other_support * len(shop_baskets)
            if numerator >= 2 * denominator:
                ratio = numerator / denominator if other_support else None
                expected.append(
                    (shop, len(itemset), list(itemset), support, other_support, ratio)
                )
    baskets = build_baskets(purchases).withColumn(
        "shop", dayofmonth("purchase_date") % shops
    )
    with settings(spark, SMALL_BROADCAST):
        actual = shuffles.collect(mine_contrast_itemsets(baskets, "shop", 4, 3, 2))
    assert actual and actual == sorted(expected)
    assert bool(shuffles.carrying("_high", "_low")) == (shops > 3)
