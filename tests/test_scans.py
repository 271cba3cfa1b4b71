"""Tests that jobs limit scans of large tables without changing their results."""

from __future__ import annotations

import re
from collections.abc import Callable
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from cobuy.jobs import itemset_store
from cobuy.jobs.itemset_store import ItemsetStore
from cobuy.operators import variants
from cobuy.sources.store import TableStore
from tests.support import (
    collect_by_itemset,
    count_subsets,
    day,
    create_purchases_df,
    collect_sorted_rows,
)

PRICED_PURCHASES_SCHEMA = (
    "purchase_date DATE, customer_id STRING, article_id BIGINT, price DECIMAL(9,2)"
)


@pytest.fixture
def scans(spark, capsys, monkeypatch) -> Callable[..., int]:
    """Capture write plans and return a function counting Parquet scans with all given columns."""
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget

    def explain_and_write(df):
        df.explain("formatted")
        plans.append(capsys.readouterr().out)
        return original_write(df)

    def count_scans(*columns: str, folder: str = "") -> int:
        scan_nodes = re.findall(
            r"\) Scan parquet \nOutput (.*)\n.*\nLocation: (.*)", "".join(plans)
        )
        assert scan_nodes
        return sum(
            folder in location
            and set(columns) <= set(re.findall(r"(\w+)#", output_columns))
            for output_columns, location in scan_nodes
        )

    monkeypatch.setattr(df_class, "write", property(explain_and_write))
    return count_scans


@pytest.mark.parametrize("widest", [3, 70])
def test_revenue_mining_scans_baskets_once_per_pass(spark, scans, widest):
    purchases = create_purchases_df(
        spark, [(0, "a", [0, 1, 2]), (0, "b", range(widest))]
    )
    itemsets = variants.mine_revenue_itemsets(
        purchases.withColumn("price", lit(1)), Decimal(3), 3
    )
    assert itemsets.filter("k = 3").count() == widest * (widest - 1) * (widest - 2) // 6
    assert collect_by_itemset(itemsets.filter("support = 2"), "revenue") == {
        (0, 1): 4,
        (0, 2): 4,
        (1, 2): 4,
        (0, 1, 2): 6,
    }
    count_passes, projection_passes = 3, 2
    assert scans("tail") == count_passes + projection_passes


def test_revenue_mining_prunes_tails_with_fewer_than_two_items(spark, monkeypatch):
    def explode_pairs_spy(tails, *args, **kwargs):
        captured_tails.append(collect_sorted_rows(tails, "tail.item"))
        return original_explode_pairs(tails, *args, **kwargs)

    captured_tails = []
    original_explode_pairs = variants.explode_pairs
    monkeypatch.setattr(variants, "explode_pairs", explode_pairs_spy)
    purchases = create_purchases_df(
        spark, [(0, "a", [1]), (0, "b", [1, 2]), (0, "c", [1, 2, 3])]
    )
    variants.mine_revenue_itemsets(purchases.withColumn("price", lit(1)), Decimal(1), 3)
    assert captured_tails == [[([1, 2],), ([1, 2, 3],)], [([2, 3],)]]


def test_revenue_is_exact_with_nulls_and_extreme_prices(spark, either_plan):
    max_price = Decimal("9999999.99")
    cent = Decimal("0.01")
    line_items = [
        (1, max_price),
        (1, max_price),
        (1, max_price),
        (2, cent),
        (2, -max_price),
        (3, None),
    ]
    rows = [(day(0), "", article, price) for article, price in line_items]
    rows += [
        (None, "", 4, max_price),
        (day(0), None, 4, max_price),
        (day(0), "", None, max_price),
    ]
    purchases = spark.createDataFrame(
        [*rows, (day(1), "", 2, cent)], PRICED_PURCHASES_SCHEMA
    )
    itemsets = variants.mine_revenue_itemsets(purchases, 3 * max_price + cent / 2, 3)
    assert dict(itemsets.dtypes)["revenue"] == "decimal(20,2)"
    assert collect_sorted_rows(itemsets) == [
        (2, [1, 2], 1, 3 * max_price + cent),
        (3, [1, 2, 3], 1, 3 * max_price + cent),
    ]
    singletons = variants.mine_revenue_itemsets(
        purchases.filter("article_id = 2"), cent, 3
    )
    assert collect_sorted_rows(singletons) == [(1, [2], 2, 2 * cent)]
    assert not collect_sorted_rows(
        variants.mine_revenue_itemsets(purchases.filter("article_id = 4"), cent, 3)
    )


def test_incremental_update_scans_for_wide_baskets_once(spark, scans, tmp_path):
    store = ItemsetStore(spark, tmp_path, min_count=3, max_size=3)
    store.add_purchases(
        create_purchases_df(spark, [(0, "a", range(20)), (0, "b", range(70))]), "one"
    )
    assert not scans("customer_id", "items")
    initial_scans = scans("items", folder="/baskets/")
    store.add_purchases(create_purchases_df(spark, [(40, "a", range(20))]), "two")
    expected = dict.fromkeys(count_subsets([range(20)], 3), (3, 2))
    assert collect_by_itemset(store.itemsets, "support", "old_support") == expected
    num_levels = 3
    assert scans("items", folder="/baskets/") - initial_scans == num_levels + 1
    assert scans("before") == 1


def test_empty_loads_null_keys_and_duplicates_do_not_increase_support(spark, tmp_path):
    store = ItemsetStore(spark, tmp_path, min_count=2, max_size=2)
    store.add_purchases(
        create_purchases_df(spark, [(0, None, [1, 2]), (0, "a", [None])]), "nulls"
    )
    assert not collect_sorted_rows(store.baskets) and not collect_sorted_rows(
        store.itemsets
    )
    duplicate_purchases = create_purchases_df(
        spark, [(0, "a", [1, 2, 2]), (0, "", [1, None])] * 2
    )
    store.add_purchases(duplicate_purchases, "twice")
    assert collect_sorted_rows(store.itemsets) == [(1, [1], 2, 0)]
    store.add_purchases(duplicate_purchases, "the same rows")
    assert collect_sorted_rows(store.itemsets) == [(1, [1], 2, 2)]
    assert collect_sorted_rows(store.baskets) == [
        (day(0), "", [1]),
        (day(0), "a", [1, 2]),
    ]


def test_initial_load_commits_nothing_when_mining_fails(spark, tmp_path, monkeypatch):
    def simulate_failure(*_, **__):
        raise RuntimeError("the cluster went away")

    store = ItemsetStore(spark, tmp_path, 1, 1)
    purchases = create_purchases_df(spark, [(0, "a", [1])])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(itemset_store, "mine", simulate_failure)
        store.add_purchases(purchases, "one")
    assert TableStore(spark, tmp_path).version == 0
    assert store.add_purchases(purchases, "one")
    assert collect_sorted_rows(store.itemsets) == [(1, [1], 1, 0)]
