"""Tests for connected components, PageRank and community detection on the co-purchase graph."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from cobuy.operators.communities import find_communities
from cobuy.operators.network import connected_families, page_rank
from tests.support import collect_sorted_rows


def create_edges_df(spark, edges):
    rows = [(*edge, 1)[:3] for edge in edges]
    return spark.createDataFrame(rows, "item BIGINT, partner BIGINT, support BIGINT")


def test_long_shuffled_path_is_one_connected_component(spark, either_plan):
    path_nodes = random.Random(1).sample(range(100), 100)
    star_edges = [(500, leaf) for leaf in (-7, 201, 202)]
    components_df = connected_families(
        create_edges_df(spark, [*pairwise(path_nodes), *star_edges, (201, 202)])
    )
    expected = [
        (item, 0, 100, 1 if item in (path_nodes[0], path_nodes[-1]) else 2)
        for item in path_nodes
    ]
    expected += [(-7, -7, 4, 1), (201, -7, 4, 2), (202, -7, 4, 2), (500, -7, 4, 3)]
    assert collect_sorted_rows(components_df) == sorted(expected)


def test_page_rank_matches_exact_solution_with_high_degree_node(spark, either_plan):
    rng = random.Random(2)
    edges = [(0, leaf, rng.randint(1, 50)) for leaf in range(1, 450)]
    edges += [(1, 2, 900), (2, 3, 5), (450, 451, 7)]
    weights = np.zeros((452, 452))
    for item, partner, support in edges:
        weights[item, partner] = weights[partner, item] = support
    weighted_degrees = weights.sum(axis=0)
    expected_scores = np.linalg.solve(
        np.eye(452) - 0.85 * weights / weighted_degrees, np.full(452, 0.15 / 452)
    )
    _, actual_degrees, actual_scores = zip(
        *collect_sorted_rows(page_rank(create_edges_df(spark, edges)))
    )
    assert list(actual_degrees) == list(weighted_degrees)
    assert actual_scores == pytest.approx(expected_scores, rel=1e-7)


def test_ring_of_cliques_has_one_community_per_clique(spark, either_plan):
    cliques = [range(start, 30, 6) for start in range(6)]
    edges = [(*pair, 10) for clique in cliques for pair in combinations(clique, 2)]
    edges += [(start, (start + 1) % 6 + 6, 10) for start in range(6)]
    assert collect_sorted_rows(find_communities(create_edges_df(spark, edges))) == [
        (item, item % 6, 5, 0.8 if item < 12 else 1.0) for item in range(30)
    ]


@pytest.mark.parametrize("analysis", [connected_families, page_rank, find_communities])
def test_empty_graph_returns_no_rows(spark, analysis):
    assert analysis(create_edges_df(spark, [])).isEmpty()
