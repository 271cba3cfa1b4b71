from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from cobuy.plans.staging import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    encode_text,
)

CLEAN_ROWS = [
    (n, generate_text(n // 3, 150, lang), lang)
    for n, lang in enumerate([*SYLLABLES] * 20)
]

# The email address is synthetic.
TEXT_WITH_PII = (
    f"{generate_text(70, 80)} jo.doe@mail.example.org {generate_text(71, 80)}"
)

ROWS = [
    *CLEAN_ROWS,
    CLEAN_ROWS[0],
    (100, CLEAN_ROWS[1][1], "bb"),
    (101, f"{CLEAN_ROWS[2][1]} ado", "cc"),
    (102, generate_text(72, 200).replace(" ", "$$$ "), "aa"),
    (103, TEXT_WITH_PII, "aa"),
    (104, generate_text(73, 6000, "bb"), None),
    *EDGE_CASE_ROWS[:7],
]


def create_documents_df(spark, rows):
    docs = documents(spark, rows, "source", "kept", "score", "spans", "box", "length")
    return docs.withColumn("n_chars", length("text").cast("long"))


def test_each_stage_produces_expected_output(spark):
    docs = raw_df = create_documents_df(spark, ROWS)
    row_counts = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs = materialize(transform(spark, docs, ""))
        assert docs.dtypes == raw_df.dtypes
        row_counts.append(docs.count())
    assert row_counts == [65, 65, 62, 62]
    rows_by_id = {row.doc_id: row for row in docs.collect()}
    assert all(
        rows_by_id[doc_id][:3] == (doc_id, text, lang)
        for doc_id, text, lang in CLEAN_ROWS
    )
    assert rows_by_id[103].text == TEXT_WITH_PII.replace(
        "jo.doe@mail.example.org", "[EMAIL]"
    )
    assert rows_by_id[104].lang == "bb"
    assert all(row.n_chars == len(row.text) for row in rows_by_id.values())
    assert all(row[3:9] == ("theirs",) * 6 for row in rows_by_id.values())

    token_ids = defaultdict(list)
    for piece in (
        corpus_pipeline.pack_sequences(spark, docs, "").orderBy("piece").collect()
    ):
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert token_ids == {
        doc_id: encode_text(row.text, 0) for doc_id, row in rows_by_id.items()
    }


def test_drops_documents_with_undetermined_language(spark):
    docs = create_documents_df(
        spark, [*CLEAN_ROWS, (100, "12 34", "aa"), *EDGE_CASE_ROWS[:3]]
    )
    filtered_rows = corpus_pipeline.keep_clear_language(spark, docs, "").collect()
    assert sorted(row[:3] for row in filtered_rows) == CLEAN_ROWS


def test_stage_output_supports_column_pruning(spark):
    docs = materialize(
        create_documents_df(spark, CLEAN_ROWS).withColumn("_0", lit("theirs"))
    )
    result_df = corpus_pipeline.keep_good_quality(spark, docs, "").select(
        "doc_id", "source", "_0"
    )
    assert sorted(result_df.collect()) == [
        (doc_id, "theirs", "theirs") for doc_id, _, _ in CLEAN_ROWS
    ]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:7]])
def test_returns_empty_output_without_valid_documents(spark, tmp_path, rows):
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
