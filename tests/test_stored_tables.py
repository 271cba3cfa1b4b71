"""Tests for the jobs that incrementally update stored tables."""

from __future__ import annotations

import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from cobuy.errors import IncompleteErasureError, RunMismatchError
from cobuy.jobs.basket_table import BASKETS_TABLE, merge_purchases
from cobuy.jobs.daily_pairs import (
    backfill_daily_pairs,
    build_daily_pairs,
    read_daily_pairs,
)
from cobuy.jobs.itemset_store import ItemsetStore
from cobuy.sources.store import TableStore
from tests.support import (
    group_visits_into_baskets,
    brute_force_itemsets,
    collect_by_itemset,
    count_subsets,
    day,
    get_file_mtimes,
    create_purchases_df,
    generate_visits,
    collect_sorted_rows,
)


def test_late_row_merge_is_idempotent_and_rewrites_only_affected_months(
    spark, tmp_path
):
    store = TableStore(spark, tmp_path)
    assert merge_purchases(
        store, create_purchases_df(spark, [(0, "a", [5, 2]), (40, "a", [1])]), "one"
    )
    february_partition = store.parts(BASKETS_TABLE)["2024-02-01"]
    late_purchases = create_purchases_df(spark, [(0, "a", [2], 90), (90, "b", [7])])
    assert merge_purchases(store, late_purchases, "two")
    assert not merge_purchases(TableStore(spark, tmp_path), late_purchases, "two")

    assert collect_sorted_rows(TableStore(spark, tmp_path).read(BASKETS_TABLE)) == [
        (day(0), "a", [2, 2, 5], 2, datetime(2024, 3, 31, 12)),
        (day(40), "a", [1], 1, datetime(2024, 2, 10, 12)),
        (day(90), "b", [7], 1, datetime(2024, 3, 31, 12)),
    ]
    assert store.parts(BASKETS_TABLE)["2024-02-01"] == february_partition


def test_incremental_updates_match_full_recompute(spark, either_plan, tmp_path):
    visits = generate_visits(seed=1)
    for start, end in ((0, 70), (70, 117), (117, None)):
        store = ItemsetStore(spark, tmp_path, min_count=4, max_size=3)
        purchases = create_purchases_df(spark, visits[start:end])
        assert store.add_purchases(purchases, f"from {start}")
        assert not store.add_purchases(purchases, f"from {start}")
        old_supports = count_subsets(
            group_visits_into_baskets(visits[:start]).values(), 3
        )
        new_supports = brute_force_itemsets(
            group_visits_into_baskets(visits[:end]).values(), 4, 3
        )
        expected = {
            itemset: (support, old_supports[itemset])
            for itemset, support in new_supports.items()
        }
        assert collect_by_itemset(store.itemsets, "support", "old_support") == expected
    with pytest.raises(RunMismatchError):
        ItemsetStore(spark, tmp_path, min_count=5, max_size=3)


def test_erasure_matches_recompute_without_erased_customers(spark, tmp_path):
    visits = generate_visits(seed=2)
    store = ItemsetStore(spark, tmp_path, min_count=4, max_size=3)
    store.add_purchases(create_purchases_df(spark, visits), "all")
    customers_to_erase = spark.createDataFrame(
        [("c0",), ("c1",), ("c1",), ("nobody",)], ["customer_id"]
    )
    report = store.erase_customers(customers_to_erase)

    remaining_baskets = group_visits_into_baskets(
        visit for visit in visits if visit[1] not in ("c0", "c1")
    )
    new_supports = count_subsets(remaining_baskets.values(), 3)
    assert collect_by_itemset(report, "support", "support_after", "kept") == {
        itemset: (support, new_supports[itemset], new_supports[itemset] >= 4)
        for itemset, support in brute_force_itemsets(
            group_visits_into_baskets(visits).values(), 4, 3
        ).items()
    }
    assert collect_by_itemset(store.itemsets) == brute_force_itemsets(
        remaining_baskets.values(), 4, 3
    )
    assert store.baskets.count() == len(remaining_baskets)
    mtimes = get_file_mtimes(tmp_path)
    store.erase_customers(customers_to_erase)
    assert get_file_mtimes(tmp_path) == mtimes


def read_stored_customer_ids(store_dir) -> set[str]:
    tables = (
        pq.read_table(path, partitioning=None) for path in store_dir.rglob("*.parquet")
    )
    return {row.get("customer_id") for table in tables for row in table.to_pylist()}


@pytest.fixture
def erase(spark, tmp_path):
    """Load two batches and return a function that reopens the store and erases one customer."""
    for seed in (3, 4):
        purchases = create_purchases_df(spark, generate_visits(seed))
        ItemsetStore(spark, tmp_path, min_count=9, max_size=2).add_purchases(
            purchases, str(seed)
        )
    customers_to_erase = spark.createDataFrame([("c0",)], ["customer_id"])
    return lambda: ItemsetStore(
        spark, tmp_path, min_count=9, max_size=2
    ).erase_customers(customers_to_erase)


def test_retrying_interrupted_erasure_purges_customer_data(
    erase, tmp_path, monkeypatch
):
    def simulate_failure(*_):
        raise RuntimeError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(TableStore, "purge", simulate_failure)
        erase()
    assert "c0" in read_stored_customer_ids(tmp_path)
    erase()
    assert read_stored_customer_ids(tmp_path) & {"c0", "c1"} == {"c1"}
    mtimes = get_file_mtimes(tmp_path)
    erase()
    assert get_file_mtimes(tmp_path) == mtimes


def test_erasure_reports_stale_paths_from_previous_runs_until_deleted(
    erase, tmp_path, monkeypatch
):
    monkeypatch.setattr("cobuy.sources.store._own_folders", set())
    with pytest.raises(IncompleteErasureError) as exc_info:
        erase()
    for path in exc_info.value.paths:
        shutil.rmtree(path)
    erase()
    assert read_stored_customer_ids(tmp_path) & {"c0", "c1"} == {"c1"}


def test_appended_batches_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cobuy.sources.store._MERGED_FOLDERS", 3)
    store = TableStore(spark, tmp_path)
    folder_counts = []
    for batch_id in range(10):
        with store.commit() as txn:
            txn.append("log", spark.range(batch_id, batch_id + 1))
        folder_counts.append(len(store.parts("log")))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert collect_sorted_rows(store.read("log")) == [
        (batch_id,) for batch_id in range(10)
    ]


def test_backfill_overwrites_only_partitions_with_late_rows(spark, tmp_path):
    table_path = tmp_path / "pairs"
    initial_visits = [
        (0, "a", [1, 2]),
        (0, "b", [2, 1, 1]),
        (1, "a", [1, 2]),
        (2, "a", [4]),
    ]
    build_daily_pairs(create_purchases_df(spark, initial_visits), table_path)
    first_day_mtimes = get_file_mtimes(table_path / "purchase_date=2024-01-01")
    late_visits = [(1, "a", [3], 9), (2, "a", [5], 9), (0, None, [3], 9)]
    for _ in range(2):
        backfill_daily_pairs(
            create_purchases_df(spark, initial_visits + late_visits),
            table_path,
            datetime(2024, 1, 10, 12),
        )
        assert collect_sorted_rows(read_daily_pairs(spark, table_path)) == [
            (day(0), [1, 2], 2, False),
            (day(1), [1, 2], 1, True),
            (day(1), [1, 3], 1, True),
            (day(1), [2, 3], 1, True),
            (day(2), [4, 5], 1, True),
        ]
    assert (
        first_day_mtimes
        and get_file_mtimes(table_path / "purchase_date=2024-01-01") == first_day_mtimes
    )
