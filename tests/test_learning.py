"""Tests for the ML models on small synthetic datasets with known structure and edge cases."""

from __future__ import annotations

import random
from datetime import date

import numpy as np
import pytest

from cobuy.learning.clusters import cluster_baskets
from cobuy.learning.persistence import predict_persistence
from cobuy.learning.themes import fit_topic_model
from cobuy.learning.vectors import fit_item_vectors
from cobuy.operators.baskets import build_baskets
from tests.support import (
    create_baskets_df,
    collect_by_itemset,
    day,
    create_purchases_df,
    collect_sorted_rows,
)

# Two disjoint article clusters, 10 to 15 and 20 to 25; each basket is sampled from only one.
_RNG = random.Random(61)
TWO_CLUSTER_BASKETS = [
    _RNG.sample(range(start, start + 6), 3) for start in (10, 20) for _ in range(100)
]
EDGE_CASE_BASKETS = [None, [], [None], [10, 10, None]]

CATALOGUE_SCHEMA = "article_id BIGINT, category_id BIGINT"


def test_item_vectors_separate_clusters(spark, either_plan):
    baskets_df = create_baskets_df(
        spark, [*TWO_CLUSTER_BASKETS, *EDGE_CASE_BASKETS, *[[77]] * 5, [10, 88]]
    )
    rows = fit_item_vectors(baskets_df, min_count=5, dimensions=16).collect()
    vectors = {row.item: np.array(row.vector) for row in rows}
    assert set(vectors) == {*range(10, 16), *range(20, 26), 77}
    assert [np.linalg.norm(vector) for vector in vectors.values()] == pytest.approx(
        [1] * 13
    )
    intra_cluster_similarity = np.mean(
        [vectors[10] @ vectors[item] for item in range(11, 16)]
    )
    inter_cluster_similarity = np.mean(
        [vectors[10] @ vectors[item] for item in range(20, 26)]
    )
    assert intra_cluster_similarity > inter_cluster_similarity + 0.3


def test_clustering_groups_identical_profiles_and_reports_centroid_distance(
    spark, either_plan
):
    articles_df = spark.createDataFrame(
        [(1, 7), (2, 7), (3, 7), (4, 8), (5, None)], CATALOGUE_SCHEMA
    )
    items_by_customer = {
        "a": [1, 1, 5],
        "b": [1, 2, 99],
        "c": [1, 2, 3, 4],
        "d": [4],
        "e": [4],
        "f": [5],
    }
    purchases_df = create_purchases_df(
        spark, [(0, *entry) for entry in items_by_customer.items()]
    )
    rows = collect_sorted_rows(
        cluster_baskets(purchases_df, articles_df, 2).drop("purchase_date")
    )
    customers, sizes, clusters, distances = zip(*rows)
    assert (customers, sizes) == (tuple("abcde"), (1, 2, 4, 1, 1))
    assert clusters in ((0, 0, 0, 1, 1), (1, 1, 1, 0, 0))
    assert distances == pytest.approx([2 / 144, 2 / 144, 2 / 36, 0, 0])


def test_persistence_model_trains_on_earlier_months_only(spark):
    def build_monthly_visits(month):
        transient_pair = [100 + 2 * month, 101 + 2 * month]
        return [(31 * month + offset, "a", [1, 2]) for offset in range(9)] + [
            (31 * month + offset, "b", transient_pair) for offset in range(2)
        ]

    def forecast(months):
        rows = [
            visit for month in range(months) for visit in build_monthly_visits(month)
        ]
        baskets_df = build_baskets(create_purchases_df(spark, rows))
        predictions_df = predict_persistence(baskets_df, date(2024, 6, 15), min_count=2)
        return collect_by_itemset(predictions_df, "stays", "probability")

    with_next_month = forecast(months=7)
    without_next_month = forecast(months=6)
    assert with_next_month == {
        (1, 2): (True, pytest.approx(1, abs=0.1)),
        (110, 111): (False, pytest.approx(0, abs=0.1)),
    }
    assert without_next_month == {
        pair: (False, pytest.approx(with_next_month[pair][1]))
        for pair in with_next_month
    }


def test_persistence_probability_defaults_to_half_without_history(spark):
    baskets_df = build_baskets(
        create_purchases_df(spark, [(0, "a", [1, 2]), (1, "a", [1, 2])])
    )
    assert collect_sorted_rows(predict_persistence(baskets_df, day(0), 2)) == [
        ([1, 2], 2, False, 0.5)
    ]


def test_topic_model_recovers_clusters(spark):
    model = fit_topic_model(
        create_baskets_df(spark, TWO_CLUSTER_BASKETS + EDGE_CASE_BASKETS), 2
    )
    dominant_topics = {
        row.item: np.argmax(row.weights) for row in model.items.collect()
    }
    assert dominant_topics[10] != dominant_topics[20]
    assert all(
        topic == dominant_topics[item // 10 * 10]
        for item, topic in dominant_topics.items()
    )
    basket_rows = model.baskets.collect()
    assert len(basket_rows) == len(TWO_CLUSTER_BASKETS + EDGE_CASE_BASKETS)
    for row in basket_rows:
        expected = dominant_topics[row["items"][0]] if row["items"] else 0
        assert np.argmax(row.weights) == expected and sum(row.weights) == pytest.approx(
            1
        )


def test_topic_model_learns_items_that_occur_in_one_basket(spark, either_plan):
    baskets = [[*items, 1000 + i] for i, items in enumerate(TWO_CLUSTER_BASKETS)]
    rows = fit_topic_model(create_baskets_df(spark, baskets), 2).items.collect()
    dominant_topics = {row.item: np.argmax(row.weights) for row in rows}
    assert len(rows) == 12 + len(baskets) and dominant_topics[10] != dominant_topics[20]
    assert all(
        dominant_topics[items[-1]] == dominant_topics[items[0]] for items in baskets
    )
    assert np.sum([row.weights for row in rows], axis=0) == pytest.approx([1, 1])


def test_empty_baskets_have_uniform_topic_weights(spark):
    model = fit_topic_model(create_baskets_df(spark, [None, []]), 2, passes=1)
    assert model.items.isEmpty()
    assert collect_sorted_rows(model.baskets, "weights") == [([0.5, 0.5],)] * 2
