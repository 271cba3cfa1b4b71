"""Tests for assigning items to warehouses."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import pytest

from cobuy.operators.warehouses import assign_warehouses
from cobuy.queries.assortment import assign_articles_to_warehouses
from cobuy.queries.tables_sql import VISITS_CTE
from tests.support import create_baskets_df, query_tables


def compute_warehouse_loads(rows) -> Counter:
    loads = Counter()
    for row in rows:
        loads[row.warehouse] += row.support
    return loads


def test_high_support_items_fit_capacity_when_greedy_packing_fails(spark):
    supports = [7, 7, 6, 6, 5, 5, 4, 4, 4]
    baskets = [
        [item for item, count in enumerate(supports) if count > n] for n in range(7)
    ]
    rows = assign_warehouses(
        create_baskets_df(spark, baskets), 4, Fraction("0.275"), 2
    ).collect()
    assert [row.support for row in sorted(rows)] == supports
    assert max(compute_warehouse_loads(rows).values()) <= 13


@pytest.mark.parametrize("baskets", [[], [None, [None]], [[1, 1]]])
def test_assigns_every_item_even_when_capacity_is_exceeded(spark, baskets):
    rows = assign_warehouses(
        create_baskets_df(spark, baskets), 4, Fraction("0.275"), 1
    ).collect()
    assert [row[:2] for row in rows] == [(1, 1)] * (baskets == [[1, 1]])


def test_sample_data_has_fewer_split_shipments_than_round_robin(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    sql = f"WITH {VISITS_CTE} SELECT list(item) FROM holdings GROUP BY basket"
    baskets = [items for (items,) in query_tables(data_dir, sql).fetchall()]
    rows = assign_articles_to_warehouses(spark, data_dir).collect()
    supports = Counter(item for items in baskets for item in items)
    assert sorted(row[:2] for row in rows) == sorted(supports.items())
    assert max(compute_warehouse_loads(rows).values()) <= 0.275 * supports.total()

    def count_extra_shipments(warehouse_by_item: dict[int, int]) -> int:
        return sum(
            len({warehouse_by_item[item] for item in items}) - 1 for items in baskets
        )

    ranked_items = sorted(supports, key=lambda item: (-supports[item], item))
    round_robin = {item: rank % 4 for rank, item in enumerate(ranked_items)}
    actual = {row.article_id: row.warehouse for row in rows}
    assert count_extra_shipments(actual) <= 0.65 * count_extra_shipments(round_robin)
