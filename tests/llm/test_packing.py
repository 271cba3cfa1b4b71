from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from cobuy.llm import packing, queries
from cobuy.llm.tokens import TextEncoder, text_encoder
from cobuy.llm.workers import get_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    compute_checksum,
    documents,
    generate_text,
    encode_text,
)


def validate_sequence_lengths(rows: list[Row], capacity: int) -> list[int]:
    """Assert that all sequences are contiguous and within ``capacity``; return their lengths."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return list(end_offsets.values())


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    texts = [text for _, text in EDGE_CASE_ROWS] + [generate_text(1, 300, "bb")]
    ids, offsets = TextEncoder(get_vocabulary_path(name)).encode(pa.array(texts), 7)
    rows = [row.tolist() for row in np.split(ids, offsets[1:-1])]
    assert rows == [encode_text(text, 7, name) for text in texts]


@settings(max_examples=200, deadline=None, database=None)
@given(st.text(st.sampled_from(" \n~'sA1.́\x85") | st.characters(codec="utf-8")))
def test_per_word_encoding_preserves_token_ids(text):
    ids, _ = text_encoder(get_vocabulary_path(queries.WORD_TOKENIZER)).encode(
        pa.array([text]), 0
    )
    assert ids.tolist() == encode_text(text, 0)


def test_best_fit_selects_fullest_bin_with_capacity():
    assert packing.best_fit([7, 5, 4, 1, 3], 10) == ([0, 1, 1, 1, 0], [0, 0, 5, 9, 7])


def test_packed_sequences_preserve_document_tokens(spark):
    rows = EDGE_CASE_ROWS + [(n, generate_text(n, 3 * n)) for n in range(40)]
    docs = documents(spark, rows, "length", "piece", "ids")
    pieces_df = packing.split_into_pieces(
        docs, get_vocabulary_path(queries.WORD_TOKENIZER), 128
    )
    packed_df = packing.pack_pieces(pieces_df, 128)
    packed_rows = packed_df.collect()
    validate_sequence_lengths(packed_rows, 128)
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (
            *row[:3],
            *np.frombuffer(sequences[row.sequence_id], "<u4")[row.offset :][
                : row.length
            ],
        )
        for row in packed_rows
    )
    assert actual == Counter(
        (doc_id, start // 128, start, *ids[start : start + 128])
        for doc_id, text in rows
        for ids in [encode_text(text, 0)]
        for start in range(0, len(ids), 128)
    )


def test_merges_underfilled_bins_across_groups(spark, either_plan):
    rng = random.Random(5)
    lengths = [rng.randint(1, 60) for _ in range(1200)]
    pieces_df = spark.createDataFrame(
        pa.table({"length": lengths, "_item": lengths, "bin": lengths})
    )
    rows = packing.pack_pieces(pieces_df, 1000, group_items=12).collect()
    assert sorted((row.length, row._item, row.bin) for row in rows) == sorted(
        zip(*[lengths] * 3)
    )
    # Without merging, the 100 groups would need 100 sequences.
    assert len(validate_sequence_lengths(rows, 1000)) <= 1.3 * sum(lengths) / 1000


def test_merging_terminates_when_no_items_fit_together(spark):
    pieces_df = spark.createDataFrame(pa.table({"length": [6] * 30}))
    rows = packing.pack_pieces(pieces_df, 10, group_items=4).collect()
    assert validate_sequence_lengths(rows, 10) == [6] * 30


def test_rejects_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 lengths"):
        packing.pack_pieces(
            spark.createDataFrame(pa.table({"length": [0, None, 11, 4]})), 10
        )


def test_empty_input_returns_no_pieces(spark):
    pieces_df = packing.split_into_pieces(
        documents(spark, []), get_vocabulary_path(queries.WORD_TOKENIZER)
    )
    assert packing.pack_pieces(pieces_df).collect() == []


def test_packing_is_near_optimal_on_sample_corpus(spark, data_root):
    sf_dir = str(data_root / "sf0.001")
    rows = queries.packed_pieces(spark, sf_dir).collect()
    texts = (
        spark.read.parquet(f"{sf_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    ids = {doc_id: encode_text(text, 0) for doc_id, text in texts}
    assert all(
        row.ids_crc32 == compute_checksum(ids[row.doc_id][row.start :][:2048])
        for row in rows
    )
    lengths = validate_sequence_lengths(rows, 2048)
    assert sum(lengths) == sum(map(len, ids.values()))
    assert len(lengths) <= math.ceil(sum(lengths) / 2048) + 1
