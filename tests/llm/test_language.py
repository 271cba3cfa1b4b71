from __future__ import annotations

import numpy as np
import pytest

from cobuy.llm import language, queries
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text

LABELLED_ROWS = [
    (n, generate_text(n, 50, lang), lang) for n in range(30) for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_language_model(
        documents(spark, LABELLED_ROWS + EDGE_CASE_ROWS + [(1, None, "xx")])
    )


@pytest.mark.parametrize("count", [2, 4, 7, 40])
def test_codewords_meet_minimum_hamming_distance(count):
    codewords = language.make_codewords(count, np.random.default_rng(0))
    distances = (codewords[:, None] != codewords).sum(2)[np.triu_indices(count, 1)]
    assert distances.min() >= codewords.shape[1] / 4
    assert (np.abs(codewords.sum(0)) < count).all()


def test_decode_corrects_bit_errors():
    codewords = language.make_codewords(5, np.random.default_rng(0))
    decoder = language.LanguageModel(
        list("abcde"), codewords, codewords, np.full(codewords.shape, 1 / 15)
    )
    margins = 3 * codewords
    margins[:, [0, 4, 9]] *= -1
    assert decoder.decode(margins).argmax(1).tolist() == [0, 1, 2, 3, 4]


def test_classifies_unseen_documents_using_full_text(spark, model):
    rows = [
        (n, generate_text(n, 12, lang), lang)
        for n in range(100, 120)
        for lang in SYLLABLES
    ]
    rows.append(
        (1, generate_text(1, 2000, "aa") + " " + generate_text(2, 20_000, "cc"), "cc")
    )
    predictions = language.identify_language(documents(spark, rows), model).collect()
    assert model.languages == sorted(SYLLABLES)
    assert all(row.lang_pred == row.lang and not row.ambiguous for row in predictions)


def test_flags_evenly_mixed_languages_as_ambiguous(spark, model):
    rows = [
        (n, f"{generate_text(1, n, 'aa')} {generate_text(2, 200 - n, 'bb')}")
        for n in range(0, 201, 2)
    ]
    predictions = language.identify_language(documents(spark, rows), model).collect()
    ambiguous_ids = [row.doc_id for row in predictions if row.ambiguous]
    assert ambiguous_ids and min(ambiguous_ids) > 40 and max(ambiguous_ids) < 160


def test_handles_edge_cases_and_preserves_passthrough_columns(spark, model):
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, "12 + 34 = ?")], "score", "_0", "a.b")
    predictions = language.identify_language(docs, model).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        1,
        900,
        901,
        902,
    }
    assert all(
        0 <= row.score <= 1 and row._0 == row["a.b"] == "theirs" for row in predictions
    )
    assert language.identify_language(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labelled", "expected"), [([], ("und", 0)), (LABELLED_ROWS[:1], ("aa", 1))]
)
def test_handles_fewer_than_two_languages(spark, labelled, expected):
    fitted_model = language.fit_language_model(documents(spark, labelled))
    row = language.identify_language(
        documents(spark, [(1, "some words")]), fitted_model
    ).first()
    assert (row.lang_pred, row.score) == expected


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    labelled_df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = (
        queries.document_languages(spark, sf_dir)
        .join(labelled_df, "doc_id")
        .drop("text")
        .collect()
    )
    held_out_matches = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == labelled_df.count()
    assert 0.2 < len(held_out_matches) / len(rows) < 0.3
    assert np.mean(held_out_matches) > 0.98
