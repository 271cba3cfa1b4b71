"""Tests for readers and writers. The malformed lines in this module are synthetic."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from cobuy import (
    read_baskets,
    read_candidates,
    read_itemsets,
    read_purchases,
    write_baskets,
    write_candidates,
    write_itemsets,
)
from cobuy.errors import ConcurrentCommitError, MalformedLineError, OutputExistsError
from cobuy.sources.basket_files import classify_basket_lines
from cobuy.sources.lines import read_lines, restore_files
from cobuy.sources.purchase_log import classify_purchase_lines
from cobuy.sources.reports import read_report, write_report
from cobuy.sources.store import TableStore
from tests.support import (
    create_baskets_df,
    collect_by_itemset,
    create_itemsets_df,
    read_sorted_lines,
    collect_sorted_rows,
    settings,
    write_files,
)

VALID_INTEGERS = {
    "007": 7,
    " +5 ": 5,
    "-0": 0,
    "-1": -1,
    "0" * 40 + "3": 3,
    "9223372036854775807": 2**63 - 1,
    "-9223372036854775808": -(2**63),
}
INVALID_INTEGERS = [
    " ",
    "x",
    "1.0",
    "1e3",
    "+",
    "--1",
    "1 2",
    "\t1",
    '"1"',
    "١٢",
    "1 ",
    str(2**63),
]


def create_lines_df(spark, lines):
    return spark.createDataFrame(
        [("f", line) for line in lines], "file_name STRING, line STRING"
    )


@pytest.fixture(params=["true", "false"])
def either_cast_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_classify_purchase_lines_assigns_first_matching_status(spark, either_cast_mode):
    rejected_lines = {
        "": "blank",
        "   ": "blank",
        "\t": "short",
        "d,c": "short",
        ",,article_id,price": "header",
        "d,c,ARTICLE_ID": "bad_item",
        "d,,5,9": "empty_key",
        ",,": "empty_key",
        "d,c,": "bad_item",
        **{f"d,c,{text}": "bad_item" for text in INVALID_INTEGERS},
    }
    expected = {
        line: (status, None, None, None) for line, status in rejected_lines.items()
    }
    expected |= {
        f' ,"c,{text},x,,': ("ok", " ", '"c', n) for text, n in VALID_INTEGERS.items()
    }
    classified = classify_purchase_lines(create_lines_df(spark, expected)).collect()
    assert {row.line: tuple(row[2:]) for row in classified} == expected


def test_classify_basket_lines_assigns_expected_status(spark, either_cast_mode):
    expected = {
        "": ("blank", None, None),
        " , ,,": ("blank", None, None),
        "id": ("ok", "id", []),
        "é😀 ,3,,2,3,": ("ok", "é😀 ", [3, 2, 3]),
        ",,4,5": ("ok", "4", [5]),
        " ,5": ("ok", " ", [5]),
        **{f"id,1,{text}": ("ok", "id", [1, n]) for text, n in VALID_INTEGERS.items()},
        **{f"id,1,{text}": ("bad_item", None, None) for text in INVALID_INTEGERS},
    }
    classified = classify_basket_lines(create_lines_df(spark, expected)).collect()
    assert {row.line: tuple(row[2:]) for row in classified} == expected


def test_long_basket_line_is_not_truncated(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"wide.txt": [",".join(map(str, range(300_000)))]}
    )
    baskets = read_baskets(spark, input_dir, has_id=False)
    assert collect_sorted_rows(baskets.select(F.size("items"))) == [(300_000,)]


def test_strict_mode_raises_on_malformed_lines_but_skips_blanks_and_headers(
    spark, tmp_path
):
    valid_dir = write_files(
        tmp_path / "clean", {"a.csv": ["d,c,article_id", "", "d,c,1"]}
    )
    assert collect_sorted_rows(read_purchases(spark, valid_dir, strict=True)) == [
        ("d", "c", 1)
    ]
    malformed_dir = write_files(tmp_path / "faulty", {"b.csv": ["1,2,3", "1,2,x"]})
    for reader in (read_purchases, read_baskets):
        assert reader(spark, malformed_dir).count() == 1
        with pytest.raises(MalformedLineError, match="bad_item line in b.csv: '1,2,x'"):
            reader(spark, malformed_dir, strict=True)


def test_read_lines_preserves_names_and_content_of_plain_and_split_files(
    spark, tmp_path
):
    files = {"001": ["a", "", " b "], "week 1+2 (50%).csv": ['"é",']}
    rows = sorted((name, line) for name, lines in files.items() for line in lines)
    assert (
        collect_sorted_rows(read_lines(spark, write_files(tmp_path / "plain", files)))
        == rows
    )
    rows = sorted([*rows, ("", "x"), ("_SUCCESS", ""), ("mañana/=:", "y")])
    restore_files(
        spark.createDataFrame(rows, ["file_name", "line"]), tmp_path / "split"
    )
    assert collect_sorted_rows(read_lines(spark, tmp_path / "split")) == rows


def test_baskets_round_trip_with_and_without_ids(spark, tmp_path):
    baskets = create_baskets_df(spark, [[10, None, 9, 10], None])
    write_baskets(baskets, tmp_path / "ids")
    assert read_sorted_lines(tmp_path / "ids") == ["same", "same,9,10,10"]
    assert collect_sorted_rows(read_baskets(spark, tmp_path / "ids")) == [
        ("same", []),
        ("same", [9, 10, 10]),
    ]
    write_baskets(baskets, tmp_path / "bare", id_column=None)
    assert collect_sorted_rows(
        read_baskets(spark, tmp_path / "bare", has_id=False)
    ) == [(None, [9, 10, 10])]


def test_write_baskets_rejects_id_containing_delimiter(spark, tmp_path):
    baskets = create_baskets_df(spark, [[1]]).withColumn("basket_id", lit("7,8"))
    with pytest.raises(Exception, match="basket id cannot be written: 7,8"):
        write_baskets(baskets, tmp_path / "out")


def test_itemset_levels_round_trip_and_require_explicit_overwrite(spark, tmp_path):
    supports = {(9, 10): 3, (-1, 2**40): 2**35}
    itemsets_path = tmp_path / "a" / "K2"
    candidates_path = tmp_path / "a" / "C2"
    write_itemsets(create_itemsets_df(spark, supports), itemsets_path)
    write_candidates(create_itemsets_df(spark, supports), candidates_path)
    assert "9,10,3" in read_sorted_lines(itemsets_path) and "9,10" in read_sorted_lines(
        candidates_path
    )
    for size in (2, None):
        assert collect_by_itemset(read_itemsets(spark, itemsets_path, size)) == supports
        sizes = collect_by_itemset(read_candidates(spark, candidates_path, size), "k")
        assert sizes == dict.fromkeys(supports, 2)
    with pytest.raises(OutputExistsError):
        write_itemsets(create_itemsets_df(spark, []), itemsets_path)
    write_itemsets(create_itemsets_df(spark, []), itemsets_path, overwrite=True)
    assert read_itemsets(spark, itemsets_path, 2).isEmpty()


def test_read_itemsets_loads_only_valid_lines_from_part_files(spark, tmp_path):
    files = {
        "part-r-00000": ["10, 09,,4,", "", "1,2", "1,1,5", "1,2,3,4", "1,x,3"],
        "_tmp.part-r-00000": ["5,6,7"],
        "notes.txt": ["5,6,7"],
    }
    assert collect_sorted_rows(
        read_itemsets(spark, write_files(tmp_path, files), 2)
    ) == [(2, [9, 10], 4)]


def test_report_round_trip_preserves_special_characters_and_nulls(spark, tmp_path):
    names = [
        ' "Café", 5" ',
        "a\\",
        'b\\"',
        "two\nlines",
        "c\r\nd",
        "e\rf",
        "#",
        "",
        '""',
        None,
    ]
    rows = [(index, name, Decimal("1.50"), 1 / 3) for index, name in enumerate(names)]
    report = spark.createDataFrame(
        rows, "at INT, name STRING, price DECIMAL(20,2), share DOUBLE"
    )
    write_report(report, tmp_path / "report")
    assert (
        collect_sorted_rows(read_report(spark, tmp_path / "report", report.schema))
        == rows
    )


def test_failed_commit_leaves_store_unchanged(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.commit() as txn:
        txn.replace("numbers", spark.range(2))
        txn.notes["step"] = 1
    with pytest.raises(RuntimeError), store.commit() as txn:
        txn.append("numbers", spark.range(5))
        txn.notes["step"] = 2
        raise RuntimeError
    for reader in (store, TableStore(spark, tmp_path)):
        assert (collect_sorted_rows(reader.read("numbers")), reader.note("step")) == (
            [(0,), (1,)],
            1,
        )


def test_replace_partitions_overwrites_only_specified_partitions(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    partition_key = expr("string(id % 3)")
    with store.commit() as txn:
        txn.replace_partitions("numbers", spark.range(6), partition_key, [])
    original_partition = store.parts("numbers")["0"]
    for start in (7, 10, 13):
        with store.commit() as txn:
            txn.replace_partitions(
                "numbers", spark.range(start, start + 1), partition_key, ["1", "2"]
            )
    assert collect_sorted_rows(store.read("numbers")) == [(0,), (3,), (13,)]
    assert collect_sorted_rows(store.read("numbers", ["1", "2"])) == [(13,)]
    assert store.parts("numbers")["0"] == original_partition
    assert collect_sorted_rows(
        spark.read.schema("id BIGINT").parquet(*store.superseded())
    ) == [(10,)]


def test_superseded_versions_are_cleaned_up(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    for size in range(5):
        with store.commit() as txn:
            txn.replace("numbers", spark.range(size))
    assert len(list((tmp_path / "numbers").iterdir())) == 2


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    with first_writer.commit() as txn:
        txn.notes["writer"] = "first"
    with pytest.raises(ConcurrentCommitError), second_writer.commit() as txn:
        txn.notes["writer"] = "second"
    assert TableStore(spark, tmp_path).note("writer") == "first"
