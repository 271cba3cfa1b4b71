from __future__ import annotations

import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from cobuy.errors import RunMismatchError
from cobuy.llm import queries, sharding
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def create_records_df(spark, ids, seed=0):
    rng = random.Random(seed)
    columns = {"doc_id": ids, "size": [rng.randint(1, 100) for _ in ids]}
    return spark.createDataFrame(pa.table(columns), "doc_id long, size long")


def compute_shard_skew(df, slot_map) -> float:
    loads = sharding.assign_shards(df, slot_map).groupBy("shard").sum("size").collect()
    assert sorted(shard for shard, _ in loads) == list(range(slot_map.n_shards))
    return max(load for _, load in loads) * len(loads) / sum(load for _, load in loads)


def test_rebalance_minimizes_slot_reassignments(spark, tmp_path):
    df = create_records_df(spark, list(range(8000)))
    store = sharding.SlotMapStore(spark, str(tmp_path))
    initial, unchanged, scaled_out, scaled_in = (
        sharding.rebalance(df, store, n) for n in (10, 10, 11, 10)
    )
    assert [store.read(version) for version in (1, 2, 3, 4)] == [
        initial,
        unchanged,
        scaled_out,
        scaled_in,
    ]
    assert unchanged.moved_since(initial) == []
    assert 0 < len(scaled_out.moved_since(initial)) < 4096 / 8
    assert {scaled_out.shards[slot] for slot in scaled_in.moved_since(scaled_out)} == {
        10
    }
    assert all(
        compute_shard_skew(df, slot_map) < 1.011
        for slot_map in (initial, scaled_out, scaled_in)
    )
    with pytest.raises(RunMismatchError):
        sharding.rebalance(df, store, 10, n_slots=64)


@pytest.mark.parametrize("hot", [7, None])
def test_distributes_hot_key_across_shards(spark, tmp_path, hot):
    df = create_records_df(spark, [*range(6000), *[hot] * 3000])
    slot_map = sharding.rebalance(df, sharding.SlotMapStore(spark, str(tmp_path)), 8)
    assert len(slot_map.crowded) == 1
    assert compute_shard_skew(df, slot_map) < 1.08


def test_shard_files_preserve_passthrough_columns(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_ROWS, "shard", "_row", "rank", "a.b").selectExpr(
        "*", "1 AS size"
    )
    slot_map = sharding.rebalance(
        docs, sharding.SlotMapStore(spark, str(tmp_path / "maps")), 3
    )
    numbered_df = sharding.number_within_shards(
        sharding.assign_shards(docs, slot_map), [], "place"
    )
    sharding.write_shards(numbered_df, str(tmp_path / "out"))
    rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert {(row._row, row.rank, row["a.b"]) for row in rows} == {("theirs",) * 3}
    assert {row.shard for row in rows} == {0, 1, 2}


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS + [(n, generate_text(n, 40)) for n in range(400)], []]
)
def test_numbers_all_documents_contiguously_within_shards(spark, tmp_path, rows):
    documents(spark, rows, "size", "slot").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.document_shards(spark, str(tmp_path))
    actual = result_df.collect()
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes")
        for doc_id, text in encoded_rows
    ]
    assert Counter(row[:4] for row in actual) == Counter(expected)
    for shard, count in Counter(row.shard for row in actual).items():
        assert sorted(row.slot for row in actual if row.shard == shard) == list(
            range(count)
        )
