"""Tests for staging, joins, pair expansion and ranking, including their physical plans."""

from __future__ import annotations

import re
from itertools import combinations
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from cobuy import count_support, frequent_itemsets, generate_candidates
from cobuy.errors import SharedFolderError
from cobuy.plans.expansion import generate_pairs_per_group, explode_pairs_tiled
from cobuy.plans.joins import join_lookup
from cobuy.plans.limits import BROADCAST_BYTES, BROADCAST_ROWS, EXPANSION_ROWS
from cobuy.plans.ranking import top_per_group, with_global_rank
from cobuy.plans.staging import (
    SHARED_FOLDER_SETTING,
    get_shared_folder,
    stage,
    staging_scope,
)
from tests.support import (
    create_baskets_df,
    generate_baskets,
    collect_sorted_rows,
    settings,
)

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_query_plan(df: DataFrame, capsys: pytest.CaptureFixture) -> str:
    df.explain()
    return capsys.readouterr().out


def compute_max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_input_files(df: DataFrame) -> list[Path]:
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame in which about two thirds of the rows have key 0."""
    return spark.range(30_000).selectExpr("id", "if(id % 3 = 0, id % 100, 0) AS key")


def test_stage_collects_metrics_and_writes_to_shared_folder(spark):
    staged = stage(spark.range(10), total=F.sum("id"))
    assert (staged.rows, staged.metrics) == (10, {"total": 45})
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING)
    assert all(
        path.is_relative_to(shared_folder) for path in get_input_files(staged.frame)
    )


def test_staging_scope_deletes_only_its_own_files(spark):
    staged_before_scope = stage(spark.range(3))
    with staging_scope():
        scoped_files = get_input_files(stage(spark.range(3)).frame)
    assert scoped_files and not any(path.exists() for path in scoped_files)
    assert staged_before_scope.frame.count() == 3


def test_missing_shared_folder_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SharedFolderError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize("limit", [BROADCAST_ROWS, BROADCAST_BYTES])
def test_lookup_is_broadcast_only_within_limits(spark, skewed, capsys, limit):
    lookup = stage(skewed.groupBy("key").count())
    assert "BroadcastHashJoin" in get_query_plan(
        join_lookup(skewed, lookup, "key"), capsys
    )
    with settings(spark, {limit.key: "99"}):
        assert "Broadcast" not in get_query_plan(
            join_lookup(skewed, lookup, "key"), capsys
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup = stage(skewed.filter("key < 50").groupBy("key").count())
    with settings(spark, {BROADCAST_ROWS.key: "0"}):
        salted_df = join_lookup(skewed, lookup, "key", how, load="count")
        assert collect_sorted_rows(salted_df) == collect_sorted_rows(
            skewed.join(lookup.frame, "key", how)
        )


def test_salting_distributes_hot_key_across_partitions(spark, skewed):
    lookup = stage(skewed.groupBy("key").count())
    with settings(spark, {BROADCAST_ROWS.key: "0", **NO_COALESCING}):
        assert (
            compute_max_partition_fraction(
                join_lookup(skewed, lookup, "key", load="count")
            )
            < 0.2
        )


def test_aqe_splits_skewed_partition_when_key_counts_are_unknown(spark, skewed, capsys):
    lookup = stage(skewed.groupBy("key").count())
    small_partition_conf = {
        BROADCAST_ROWS.key: "0",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, small_partition_conf):
        joined_df = join_lookup(skewed, lookup, "key")
        for result_df in (joined_df, joined_df.groupBy("key").sum("id")):
            result_df.collect()
            assert "skew=true" in get_query_plan(result_df, capsys)


def test_pairs_from_one_array_are_distributed_across_partitions(spark):
    with settings(spark, {EXPANSION_ROWS.key: "1600"}):
        wide_basket_df = spark.range(1).selectExpr("sequence(1, 205) AS items")
        pairs_df = explode_pairs_tiled(wide_basket_df, "items", "first", "second")
        assert collect_sorted_rows(pairs_df) == list(combinations(range(1, 206), 2))
        assert (
            compute_max_partition_fraction(pairs_df)
            <= 1.5 / spark.sparkContext.defaultParallelism
        )


def test_pairs_from_one_group_are_distributed_across_partitions(spark):
    with settings(spark, {EXPANSION_ROWS.key: "1600"}):
        group_df = spark.range(205).selectExpr("'all' AS key", "id")
        pairs_df = generate_pairs_per_group(group_df, ["key"], "id", "first", "second")
        assert collect_sorted_rows(pairs_df, "first", "second") == list(
            combinations(range(205), 2)
        )
        assert compute_max_partition_fraction(pairs_df) < 0.2


def test_mining_avoids_python_udfs_and_cross_joins(
    spark, either_plan, capsys, monkeypatch
):
    baskets_df = create_baskets_df(spark, generate_baskets(seed=1))
    original_observe = type(baskets_df).observe

    def explain_and_observe(df, *args):
        df.explain()
        return original_observe(df, *args)

    monkeypatch.setattr(type(baskets_df), "observe", explain_and_observe)
    candidates_df = generate_candidates(frequent_itemsets(baskets_df, 3, 3))
    plans = get_query_plan(count_support(baskets_df, candidates_df), capsys)
    assert plans.count("Physical Plan") > 8
    assert not re.search("Python|CartesianProduct|NestedLoop", plans)


def test_top_per_group_applies_partial_limit_before_shuffle(skewed, capsys):
    top_df = top_per_group(skewed, "key", [desc("id")], 2)
    assert "Partial" in get_query_plan(top_df, capsys)
    assert collect_sorted_rows(top_df.filter("key = 0"), "rank", "id") == [
        (1, 29_999),
        (2, 29_998),
    ]


def test_global_ranks_are_consecutive_across_partitions(spark):
    with settings(spark, NO_COALESCING):
        ranked_df = with_global_rank(
            spark.range(1000).repartition(5), [desc("id")], "place"
        )
        assert collect_sorted_rows(ranked_df) == [(i, 1000 - i) for i in range(1000)]


def test_large_compressible_arrays_are_not_broadcast(spark):
    df = spark.range(10).selectExpr(
        "id AS `a.b`", "struct(array_repeat(0, 100000)) AS nested"
    )
    with settings(spark, {"spark.cobuy.broadcastBytes": "1000000"}):
        assert not stage(df).fits_broadcast
        assert stage(df.drop("nested")).fits_broadcast
