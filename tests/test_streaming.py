"""Tests for streaming jobs, covering restarts after each batch and mid-batch failures."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from functools import partial
from itertools import combinations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import to_date

from cobuy.errors import RunMismatchError
from cobuy.jobs.basket_table import BASKETS_TABLE
from cobuy.operators.matching import ItemsetIndex
from cobuy.sources.lines import stream_lines
from cobuy.sources.store import TableStore, PendingCommit
from cobuy.streaming import counters, ingest, pairs, windows
from cobuy.streaming.replay import replay_rows, split_by_hash, split_by_time
from tests.support import (
    create_baskets_df,
    group_visits_into_baskets,
    brute_force_itemsets,
    collect_by_itemset,
    count_subsets,
    day,
    get_file_mtimes,
    create_itemsets_df,
    create_purchases_df,
    generate_baskets,
    generate_visits,
    collect_sorted_rows,
    write_files,
)

# A third of the visits are received up to three weeks late.
VISITS = [
    (*visit, visit[0] + (i % 3 == 0) * (i % 22))
    for i, visit in enumerate(generate_visits(seed=71))
]


@pytest.fixture(autouse=True)
def merge_folders_early(monkeypatch):
    monkeypatch.setattr("cobuy.sources.store._MERGED_FOLDERS", 3)


@pytest.fixture
def replay_visits(spark, tmp_path):
    def replay(job, num_batches=4, **settings) -> TableStore:
        batch_dfs = split_by_time(
            create_purchases_df(spark, VISITS), "received_at", num_batches
        )
        replay_rows(batch_dfs, partial(job, output=str(tmp_path), **settings))
        return TableStore(spark, tmp_path)

    return replay


def test_splits_are_non_empty_and_preserve_row_count(spark):
    purchases_df = create_purchases_df(spark, VISITS)
    for split in (split_by_time, split_by_hash):
        row_counts = [
            batch_df.count() for batch_df in split(purchases_df, "received_at", 3)
        ]
        assert min(row_counts) > 0 and sum(row_counts) == purchases_df.count()


def test_ingests_lines_exactly_once_across_failures(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "store"

    def run_ingestion():
        ingest.ingest_purchase_lines(
            stream_lines(spark, input_dir), str(output_dir)
        ).awaitTermination()

    # The malformed line is synthetic test data.
    write_files(
        input_dir, {"a.csv": ["d,c,article_id", "d,c,1", "d,c,1", "", "d,c,n/a"]}
    )
    run_ingestion()
    # A crash between the store commit and the checkpoint commit makes Spark replay the batch.
    for commit_file in (output_dir / "_checkpoint" / "commits").iterdir():
        commit_file.unlink()
    write_files(input_dir, {"b.csv": ["d,c,2"]})
    original_append = PendingCommit.append

    def fail_on_quarantine_append(commit, table, df):
        assert table != ingest.QUARANTINE_TABLE
        original_append(commit, table, df)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PendingCommit, "append", fail_on_quarantine_append)
        run_ingestion()
    run_ingestion()

    store = TableStore(spark, output_dir)
    assert collect_sorted_rows(store.read(ingest.PURCHASES_TABLE), "item") == [
        (1,),
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(store.read(ingest.QUARANTINE_TABLE)) == [
        ("a.csv", "d,c,n/a", "bad_item")
    ]


def test_baskets_include_rows_within_grace_period_and_quarantine_late_rows(
    replay_visits,
):
    store = replay_visits(ingest.assemble_baskets, grace_days=6)
    expected, late_count = defaultdict(list), 0
    for purchase_day, customer, articles, received_day in VISITS:
        for article in filter(None, articles if customer else ()):
            if received_day - purchase_day > 6:
                late_count += 1
            else:
                expected[day(purchase_day), customer].append(article)
    baskets = collect_sorted_rows(
        store.read(BASKETS_TABLE), "purchase_date", "customer_id", "items"
    )
    assert baskets == sorted((*key, sorted(items)) for key, items in expected.items())
    assert store.read(ingest.TOO_LATE_TABLE).count() == late_count > 0


def test_window_supports_count_each_basket_once_across_batches(replay_visits, tmp_path):
    store = replay_visits(windows.track_window_items, weeks=2, min_count=5)
    counts = Counter(
        (day(purchase_day // 7 * 7 - offset_days), article)
        for (purchase_day, _), articles in group_visits_into_baskets(VISITS).items()
        for article in articles
        for offset_days in (0, 7)
    )
    expected = sorted((*key, count) for key, count in counts.items() if count >= 5)
    assert collect_sorted_rows(store.read(windows.WINDOW_ITEMS_TABLE)) == expected
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "_checkpoint/offsets/0").read_text()
    )


def test_mines_and_retains_only_latest_window(replay_visits):
    store = replay_visits(
        windows.track_latest_itemsets, days=10, min_count=2, max_size=3
    )
    baskets = group_visits_into_baskets(VISITS)
    latest_day = max(purchase_day for purchase_day, _ in baskets)
    window = [
        articles
        for (purchase_day, _), articles in baskets.items()
        if purchase_day > latest_day - 10
    ]
    assert collect_by_itemset(
        store.read(windows.WINDOW_ITEMSETS_TABLE)
    ) == brute_force_itemsets(window, 2, 3)
    assert store.read(windows.WINDOW_BASKETS_TABLE).count() == len(window)


def test_rejects_restart_with_different_settings(replay_visits):
    replay_visits(ingest.assemble_baskets, num_batches=1, grace_days=6)
    with pytest.raises(RunMismatchError, match="grace_days"):
        replay_visits(ingest.assemble_baskets, num_batches=1, grace_days=7)


def test_alert_records_when_threshold_was_reached(replay_visits, either_plan):
    first_seen_by_basket = defaultdict(dict)
    pair_arrival_days = defaultdict(list)
    for purchase_day, customer, articles, received_day in sorted(
        VISITS, key=lambda visit: visit[3]
    ):
        for article in filter(None, articles if customer else ()):
            first_seen_by_basket[purchase_day, customer].setdefault(
                article, received_day
            )
    for first_seen in first_seen_by_basket.values():
        for first, second in combinations(sorted(first_seen), 2):
            pair_arrival_days[first, second].append(
                max(first_seen[first], first_seen[second])
            )
    alerts_df = replay_visits(pairs.alert_on_frequent_pairs, min_count=9).read(
        pairs.ALERTS_TABLE
    )
    assert collect_by_itemset(
        alerts_df.withColumn("on", to_date("reached_at")), "on"
    ) == {
        pair: day(sorted(days)[8])
        for pair, days in pair_arrival_days.items()
        if len(days) >= 9
    }


def test_small_batch_appends_only_new_entries(spark, tmp_path):
    def start_query(stream_df):
        mtime_snapshots.append(get_file_mtimes(tmp_path / "entries"))
        return pairs.alert_on_frequent_pairs(stream_df, str(tmp_path), min_count=9)

    mtime_snapshots = []
    late_visit = (0, "late", [1, 2, 3], 99)
    batches = [[*VISITS, (0, "late", [1, 2])], [late_visit]]
    replay_rows([create_purchases_df(spark, visits) for visits in batches], start_query)
    mtimes = get_file_mtimes(tmp_path / "entries")
    assert mtime_snapshots[1].items() <= mtimes.items()
    new_files = [
        str(path)
        for path in mtimes.keys() - mtime_snapshots[1].keys()
        if path.suffix == ".parquet"
    ]
    assert collect_sorted_rows(
        spark.read.parquet(*new_files), "customer_id", "article_id"
    ) == [("late", 3)]


@pytest.mark.parametrize("deliveries", [1, 5])
def test_trending_scores_are_independent_of_batch_count(replay_visits, deliveries):
    baskets = group_visits_into_baskets(VISITS)
    scores = Counter()
    latest_day = max(purchase_day for purchase_day, _ in baskets)
    for (purchase_day, _), articles in baskets.items():
        for pair in combinations(sorted(articles), 2):
            scores[pair] += 0.5 ** ((latest_day - purchase_day) / 10)
    store = replay_visits(
        pairs.track_trending_pairs, deliveries, half_life_days=10, min_score=3.3
    )
    assert collect_sorted_rows(
        store.read(pairs.TRENDING_TABLE), "first", "second", "score"
    ) == [
        (*pair, pytest.approx(score))
        for pair, score in sorted(scores.items())
        if score >= 3.3
    ]


def test_watch_list_supports_accumulate_across_batches(spark, tmp_path):
    baskets = generate_baskets(seed=72)
    itemsets = [(0, 1), (1, 0), (0, 1, 3), (98, 99)]
    index = ItemsetIndex(create_itemsets_df(spark, itemsets))
    batch_dfs = [create_baskets_df(spark, baskets[start::3]) for start in range(3)]
    replay_rows(
        batch_dfs, partial(counters.track_watch_list, output=tmp_path, watched=index)
    )
    expected = count_subsets(baskets, 3)
    supports_df = TableStore(spark, tmp_path).read(counters.SUPPORTS_TABLE)
    assert collect_by_itemset(supports_df) == {
        (0, 1): expected[0, 1],
        (0, 1, 3): expected[0, 1, 3],
    }
    changed_index = ItemsetIndex(create_itemsets_df(spark, [*itemsets, (1, 3)]))
    with pytest.raises(RunMismatchError):
        replay_rows(
            batch_dfs,
            partial(counters.track_watch_list, output=tmp_path, watched=changed_index),
        )


def test_heavy_pairs_prunes_rare_pairs_and_detects_newly_frequent_pair(spark, tmp_path):
    def generate_rare_pairs(start):
        return [[item, -item] for item in range(start, start + 40)]

    batches = [
        generate_rare_pairs(100) + [[1, 2]] * 2 + [None] * 8,
        generate_rare_pairs(200) + [[3, 4]] * 10,
        [[2, 1, 1]] * 20,
    ]
    settings = {"min_share": Fraction("0.15"), "error": Fraction("0.05")}
    batch_dfs = [create_baskets_df(spark, batch) for batch in batches]
    replay_rows(
        batch_dfs, partial(counters.track_heavy_pairs, output=tmp_path, **settings)
    )
    store = TableStore(spark, tmp_path)
    assert collect_by_itemset(store.read(counters.HEAVY_PAIRS_TABLE), "estimate") == {
        (1, 2): 20
    }
    assert store.read(counters.TRACKED_PAIRS_TABLE).count() == 2
