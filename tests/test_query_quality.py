"""Tests checking approximate and heuristic analyses against error bounds or quality thresholds."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from cobuy.queries import assortment, estimates, patterns, streams
from cobuy.queries.tables_sql import (
    CHECKOUTS_CTE,
    ITEMSET_EXPR,
    PAIRS_CTE,
    SAVED_ITEMSETS_CTE,
    VISITS_CTE,
    build_mining_cte,
)
from tests.support import query_tables

CHECKOUT_PAIRS_SQL = f"""
WITH {CHECKOUTS_CTE}, {PAIRS_CTE} SELECT item || ',' || partner, support FROM pairs WHERE item < partner"""


@pytest.fixture(scope="module")
def tables(data_root: Path) -> str:
    return str(data_root / "sf0.01")


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    return query_tables(data_dir, sql).fetchall()


def test_sampled_itemsets_have_high_recall_and_low_support_error(spark, tables):
    sql = f"WITH RECURSIVE {VISITS_CTE}, {build_mining_cte(20, 3)} SELECT {ITEMSET_EXPR}, support FROM frequent"
    exact = dict(fetch_rows(tables, sql))
    estimated = {
        r.itemset: r.estimate
        for r in estimates.sampled_itemsets(spark, tables).collect()
    }
    assert (
        np.mean([itemset in estimated for itemset in exact if exact[itemset] >= 300])
        >= 0.99
    )
    errors = [
        abs(estimated[s] - exact[s]) / max(exact[s], 100) ** 0.5 for s in estimated
    ]
    assert np.mean(np.array(errors) <= 10) >= 0.99


def test_sketch_never_underestimates_and_rarely_exceeds_error_bound(spark, tables):
    exact = Counter(dict(fetch_rows(tables, CHECKOUT_PAIRS_SQL)))
    queried_pairs = fetch_rows(
        tables,
        f"WITH {SAVED_ITEMSETS_CTE} SELECT DISTINCT {ITEMSET_EXPR} FROM saved WHERE k = 2",
    )
    rows = estimates.sketch_pair_support(spark, tables).collect()
    assert sorted((row.itemset,) for row in rows) == sorted(queried_pairs)
    errors = np.array([row.estimate - exact[row.itemset] for row in rows])
    assert errors.min() >= 0
    assert np.mean(errors <= 0.00001 * exact.total()) >= 0.99


def test_reach_has_exact_support_and_customer_counts_within_tolerance(spark, tables):
    sql = f"""
        WITH RECURSIVE {VISITS_CTE}, {build_mining_cte(20, 3)}
        SELECT {ITEMSET_EXPR}, count(*), count(DISTINCT customer_id)
        FROM held JOIN visits USING (basket) GROUP BY ALL"""
    exact = {itemset: counts for itemset, *counts in fetch_rows(tables, sql)}
    rows = estimates.approx_itemset_reach(spark, tables).collect()
    assert {row.itemset: row.support for row in rows} == {
        s: n for s, (n, _) in exact.items()
    }
    for row in rows:
        assert row.customers == pytest.approx(exact[row.itemset][1], rel=0.05, abs=2)


def test_heavy_pairs_satisfy_lossy_counting_bounds(spark, tables):
    exact = dict(fetch_rows(tables, CHECKOUT_PAIRS_SQL))
    [(checkout_count,)] = fetch_rows(tables, "SELECT count(*) FROM checkouts")
    estimated = dict(streams.stream_heavy_pairs(spark, tables).collect())
    assert {
        pair for pair, support in exact.items() if support >= 0.001 * checkout_count
    } <= estimated.keys()
    for pair, estimate in estimated.items():
        assert exact[pair] >= 0.0008 * checkout_count
        assert exact[pair] - 0.0002 * checkout_count <= estimate <= exact[pair]


def test_communities_meet_modularity_threshold(spark, tables):
    sql = f"WITH {VISITS_CTE}, {PAIRS_CTE} SELECT item, partner, support FROM pairs WHERE support >= 20"
    edges = fetch_rows(tables, sql)
    rows = assortment.copurchase_communities(spark, tables).collect()
    community_by_item = {row.article_id: row.community_id for row in rows}
    assert len(rows) == len(community_by_item) == len({item for item, _, _ in edges})
    volumes, intra_community_weight = Counter(), 0
    for item, partner, support in edges:
        volumes[community_by_item[item]] += support
        intra_community_weight += support * (
            community_by_item[item] == community_by_item[partner]
        )
    expected_fraction = sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )
    assert intra_community_weight / volumes.total() - expected_fraction >= 0.3


def test_summary_is_ranked_by_bits_saved_and_has_low_overlap(spark, tables):
    rows = sorted(patterns.summarize_itemsets(spark, tables).collect())
    sql = f"WITH RECURSIVE {CHECKOUTS_CTE}, {build_mining_cte(20)} SELECT {ITEMSET_EXPR}, support FROM frequent"
    assert {(row.itemset, row.support) for row in rows} <= set(fetch_rows(tables, sql))
    assert [row.rank for row in rows] == list(range(1, len(rows) + 1))
    assert len(rows) >= 20 and rows[-1].bits_saved > 200
    assert [row.bits_saved for row in rows] == sorted(
        (r.bits_saved for r in rows), reverse=True
    )
    items = [item for row in rows for item in row.itemset.split(",")]
    assert len(set(items)) >= 0.5 * len(items)
