"""Tests for the file-based jobs and the CLI. The malformed input lines are synthetic."""

from __future__ import annotations

from fractions import Fraction

import pytest

from cobuy import cli
from cobuy.commands import COMMANDS
from cobuy.errors import MalformedLineError, OutputExistsError, RunMismatchError
from cobuy.jobs import levels, loading, runs
from cobuy.operators.baskets import CHECKOUTS_SCHEMA
from cobuy.sources.lines import append_lines, read_lines, restore_files, write_lines
from cobuy.sources.store import TableStore
from tests.support import (
    collect_by_itemset,
    get_file_mtimes,
    read_sorted_lines,
    create_purchases_df,
    collect_sorted_rows,
    write_files,
)

EXPECTED_LEVELS = {
    "K1": ["1,2", "2,4", "3,3", "5,3"],
    "K2": ["1,3,2", "2,3,2", "2,5,3", "3,5,2"],
    "C3": ["2,3,5"],
    "K3": ["2,3,5,2"],
}


@pytest.fixture
def baskets(tmp_path) -> str:
    files = {
        "a.txt": ["1,1,3,4", "1,5,3,02,2", ""],
        "b.txt": ["3,1,2,3,5", "4,2,5", "5,1,2,x"],
    }
    return write_files(tmp_path / "baskets", files)


@pytest.fixture
def log(tmp_path) -> str:
    header = "date,customer,article_id,price"
    files = {
        "w1.csv": [
            header,
            "d1,c1,0010,0.05",
            "d1,c1,0009",
            "d1,c2,9",
            "",
            header,
            "d2,c1,100",
        ],
        "w2.csv": [header, "d1,c1,0010,0.05", "d2,c1,9", "d2,c1,10", "d2,c1", "d2,,3"],
    }
    return write_files(tmp_path / "log", files)


def read_output_levels(run_dir) -> dict[str, list[str]]:
    return {
        path.name: read_sorted_lines(path)
        for path in run_dir.iterdir()
        if read_sorted_lines(path)
    }


def fail(*_, **__):
    raise RuntimeError("the cluster went away")


def test_prepared_baskets_span_files_and_have_no_id(spark, log, tmp_path):
    runs.prepare_basket_files(spark, log, tmp_path / "out")
    assert read_sorted_lines(tmp_path / "out") == ["9", "9,10,10", "9,10,100"]
    with pytest.raises(OutputExistsError):
        runs.prepare_basket_files(spark, log, tmp_path / "out")
    with pytest.raises(MalformedLineError):
        runs.prepare_basket_files(spark, log, tmp_path / "strict", strict=True)
    assert not (tmp_path / "strict").exists()


def test_first_item_of_prepared_basket_is_not_parsed_as_id(spark, log, tmp_path):
    itemsets = runs.mine_purchase_files(spark, log, tmp_path / "out", 3, 2)
    assert collect_by_itemset(itemsets) == {(9,): 3, (10,): 3, (9, 10): 2}


def test_run_writes_directory_per_level_and_requires_explicit_overwrite(
    spark, baskets, tmp_path
):
    run_dir = tmp_path / "run"
    runs.mine_basket_files(spark, baskets, run_dir, 9, 2, end_early=True)
    assert read_output_levels(run_dir) == EXPECTED_LEVELS
    assert not (run_dir / "C5").exists()
    with pytest.raises(OutputExistsError):
        runs.mine_basket_files(spark, baskets, run_dir, 1, 4)
    runs.mine_basket_files(spark, baskets, run_dir, 1, 4, overwrite=True)
    assert read_output_levels(run_dir) == {"K1": ["2,4"]}


def test_run_writes_all_directories_after_empty_level(
    spark, baskets, tmp_path, monkeypatch
):
    monkeypatch.setattr(runs, "count_support", fail)
    run_dir = tmp_path / "run"
    assert collect_by_itemset(
        runs.mine_basket_files(spark, baskets, run_dir, 4, 4)
    ) == {(2,): 4}
    level_dirs = {path.name for path in run_dir.iterdir() if path.is_dir()}
    assert level_dirs == {"K1", "K2", "C3", "K3", "C4", "K4"}


def test_relative_support_threshold_is_rounded_up(spark, baskets, tmp_path):
    itemsets = runs.mine_by_share(spark, baskets, tmp_path / "run", 3, Fraction("0.26"))
    assert read_output_levels(tmp_path / "run") == EXPECTED_LEVELS
    assert set(collect_sorted_rows(itemsets, "threshold")) == {(2,)}
    for min_support in (0, 1.5):
        with pytest.raises(ValueError, match="share"):
            runs.mine_by_share(spark, baskets, tmp_path / "other", 3, min_support)


@pytest.mark.parametrize("partitions", [1, 5])
@pytest.mark.parametrize("write", [write_lines, append_lines, restore_files])
def test_leading_byte_order_mark_is_preserved(spark, tmp_path, write, partitions):
    lines = ["\ufeffd,c,1", "\ufeffd,c,2", "\ufeff", "\ufeff\ufeff", "\ta\tb", ""]
    lines_df = spark.createDataFrame(
        [("a.csv", line) for line in lines], ["file_name", "line"]
    )
    write(lines_df.coalesce(partitions), tmp_path / "out")
    assert collect_sorted_rows(read_lines(spark, tmp_path / "out"), "line") == sorted(
        zip(lines)
    )


def test_long_file_names_are_restored(spark, tmp_path):
    rows = [
        ("выгрузка покупок за неделю 2024-01.csv", "d,c,1"),
        ("x" * 900, "\t"),
        ("я" * 21, ""),
    ]
    restore_files(spark.createDataFrame(rows, ["file_name", "line"]), tmp_path / "out")
    assert collect_sorted_rows(read_lines(spark, tmp_path / "out")) == sorted(rows)


@pytest.mark.parametrize(("max_size", "min_count"), [(0, 1), (1, 0)])
def test_run_rejects_limits_below_one(spark, baskets, tmp_path, max_size, min_count):
    with pytest.raises(ValueError, match="at least 1"):
        runs.mine_basket_files(spark, baskets, tmp_path / "run", max_size, min_count)


def test_resumed_run_reuses_completed_levels(spark, baskets, tmp_path, monkeypatch):
    run_dir = tmp_path / "run"
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(runs, "count_support", fail)
        runs.mine_basket_files(spark, baskets, run_dir, 3, 2)
    write_files(run_dir / "K3", {"part-00000": ["7,8,9,5"], "_SUCCESS": []})
    original_mtimes = [get_file_mtimes(run_dir / name) for name in ("K1", "K2", "C3")]

    with pytest.raises(RunMismatchError):
        runs.mine_basket_files(spark, baskets, run_dir, 3, 3, resume=True)
    with pytest.raises(RunMismatchError):
        runs.mine_basket_files(spark, f"{baskets}/a.txt", run_dir, 3, 2, resume=True)
    resumed = runs.mine_basket_files(spark, baskets, run_dir, 3, 2, resume=True)

    assert read_output_levels(run_dir) == EXPECTED_LEVELS
    assert collect_sorted_rows(resumed.select("k", "reused").distinct()) == [
        (1, True),
        (2, True),
        (3, False),
    ]
    assert [
        get_file_mtimes(run_dir / name) for name in ("K1", "K2", "C3")
    ] == original_mtimes


def test_individual_steps_match_full_run(spark, baskets, tmp_path):
    run_dir = tmp_path / "run"
    levels.count_items(spark, baskets, run_dir, 2)
    levels.count_pairs(spark, baskets, run_dir / "K1", run_dir, 2)
    original_mtimes = get_file_mtimes(run_dir / "K2")
    levels.advance_level(spark, baskets, run_dir / "K2", run_dir, 3, 2)
    assert read_output_levels(run_dir) == EXPECTED_LEVELS
    assert get_file_mtimes(run_dir / "K2") == original_mtimes
    with pytest.raises(OutputExistsError):
        levels.count_candidates(spark, baskets, run_dir / "C3", run_dir, 3, 2)
    assert levels.derive_candidates(spark, run_dir / "K1", run_dir, 2).count() == 6


def test_candidate_write_failure_aborts_support_counting(
    spark, baskets, tmp_path, monkeypatch
):
    level_dir = write_files(tmp_path / "K2", {"part-0": EXPECTED_LEVELS["K2"]})
    monkeypatch.setattr(levels, "write_candidates", fail)
    with pytest.raises(RuntimeError):
        levels.advance_level(spark, baskets, level_dir, tmp_path, 3, 2)
    assert not (tmp_path / "K3").exists()


def test_loading_purchases_accounts_for_every_line(spark, log, tmp_path):
    lines = loading.load_purchase_files(spark, log, tmp_path / "out")
    assert lines.count() == 13
    assert spark.read.parquet(f"{tmp_path}/out/purchases").count() == 7
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/quarantine")) == [
        ("w2.csv", "d2,,3", "empty_key"),
        ("w2.csv", "d2,c1", "short"),
    ]


def test_loading_baskets_quarantines_malformed_lines(spark, baskets, tmp_path):
    loading.load_basket_files(spark, baskets, tmp_path / "out")
    assert ("1", [5, 3, 2, 2]) in collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/baskets")
    )
    quarantine = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert collect_sorted_rows(quarantine) == [("b.txt", "5,1,2,x", "bad_item")]
    with pytest.raises(MalformedLineError):
        loading.load_basket_files(spark, baskets, tmp_path / "strict", strict=True)


def test_export_quarantines_invalid_ids(spark, tmp_path):
    ids = [" ok ", " ok ", None, "", "  ", "a,b", "a\nb", "a\r"]
    checkouts = spark.createDataFrame(
        [(basket_id, [2, 1]) for basket_id in ids], CHECKOUTS_SCHEMA
    )
    with_ids = loading.export_baskets(checkouts, tmp_path / "ids")
    assert collect_sorted_rows(with_ids, "line") == [(" ok ,1,2",)] * 2
    assert spark.read.parquet(f"{tmp_path}/ids/quarantine").count() == 6
    without_ids = loading.export_baskets(checkouts, tmp_path / "bare", has_id=False)
    assert collect_sorted_rows(without_ids, "line") == [("1,2",)] * 8


def test_imported_run_round_trips_itemsets(spark, tmp_path):
    files = {
        "K2/part-0": ["2,1,5", "1,2,7", "1,2"],
        "C3/part-0": ["3,2,1", "1,1,2"],
        "K02/part-0": ["8,9,9"],
        "k2/part-0": ["8,9,9"],
    }
    imported = loading.import_run(
        spark, write_files(tmp_path / "run", files), tmp_path / "once"
    )
    expected = [("candidate", 3, [1, 2, 3], None), ("frequent", 2, [1, 2], 7)]
    assert collect_sorted_rows(imported) == [(*expected[0], 1), (*expected[1], 2)]
    assert spark.read.parquet(f"{tmp_path}/once/quarantine").count() == 2
    reimported = loading.import_run(
        spark, f"{tmp_path}/once/levels", tmp_path / "twice"
    )
    assert collect_sorted_rows(reimported) == [(*row, 1) for row in expected]


def test_cli_runs_job_and_reports_existing_output_error(spark, log, tmp_path, capsys):
    prepared_dir = str(tmp_path / "prepared")
    run_dir = tmp_path / "run"
    assert cli.main(["prepare", log, prepared_dir]) == 0
    assert (
        cli.main(
            [
                "mine",
                prepared_dir,
                str(run_dir),
                "2",
                "2",
                "--no-has-id",
                "--count=baskets",
            ]
        )
        == 0
    )
    assert read_output_levels(run_dir) == {"K1": ["10,2", "9,3"], "K2": ["9,10,2"]}
    assert cli.main(["prepare", log, prepared_dir]) == 1
    assert "exists" in capsys.readouterr().err


def test_cli_runs_analysis_by_name(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "out")
    assert cli.main(["analyse", "no_such_thing", data_dir, output_dir]) == 1
    assert cli.main(["analyse", "item_support", data_dir, output_dir]) == 0
    assert spark.read.parquet(output_dir).columns == [
        "item",
        "occurrences",
        "support",
        "frequent",
    ]


@pytest.mark.parametrize(
    "command", [["merge-purchases", "first"], ["stream-baskets", "7"]]
)
def test_cli_purchase_ingestion_is_idempotent(spark, tmp_path, command):
    input_dir = str(tmp_path / "inbox")
    store_dir = str(tmp_path / "store")
    create_purchases_df(spark, [(0, "a", [2, 1, None])]).write.parquet(input_dir)
    for _ in range(2):
        assert cli.main([command[0], input_dir, store_dir, command[1]]) == 0
    assert collect_sorted_rows(
        TableStore(spark, store_dir).read("baskets"), "items"
    ) == [([1, 2],)]


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: cobuy {command}" in capsys.readouterr().out
