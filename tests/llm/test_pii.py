"""Tests for PII detection and masking. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cobuy.llm import pii, queries
from cobuy.llm.pii_labels import KINDS, label_excerpts
from cobuy.llm.pii_patterns import PATTERNS, find_pattern_spans
from cobuy.llm.tagger import Tagger, tags_to_spans, spans_to_tags, viterbi
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Find PII spans with a naive reference implementation of regex matching and validation."""
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(char) for char in reversed(match[0]) if char.isdigit()]
            luhn_sum = sum(
                d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return spans


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [(n, generate_text(n, 80, lang)) for n in range(100) for lang in SYLLABLES]
    return pii.fit_pii_tagger(documents(spark, rows + EDGE_CASE_ROWS))


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"@.+- (\né😀", "ab", "0", "10.", "0255", "256", "4111", "1111"]
        )
    )
)
def test_pattern_spans_match_reference_implementation(parts):
    text = "".join(parts) + " 4111 1111 1111 1111 a@b.c"
    spans = find_pattern_spans(pa.array([text]))[0]
    assert [
        (KINDS[kind], start, end) for kind, start, end in spans
    ] == find_reference_spans(text)


def test_scans_long_digit_runs_in_linear_time():
    text = "7" * 300_000 + " a@b.c 1.2.3.4 1.2.3." + "9" * 5000
    assert [kind for kind, _, _ in find_pattern_spans(pa.array([text]))[0]] == [0, 1]


def test_spans_round_trip_through_tags():
    spans = [(0, 0, 2), (0, 2, 5), (3, 5, 6), (1, 8, 10)]
    assert tags_to_spans(spans_to_tags(10, spans)) == spans


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = Tagger(*(param.astype(float) for param in Tagger.untrained(2, rng).weights))
    symbols = rng.integers(4, size=(6, 3))
    tags = rng.integers(5, size=(6, 3))
    for param, gradient in zip(
        model.weights, model.loss_and_gradients(symbols, tags)[1]
    ):
        perturbation = 1e-6 * rng.normal(size=param.shape)
        loss_before, _ = model.loss_and_gradients(symbols, tags)
        param += perturbation
        loss_after, _ = model.loss_and_gradients(symbols, tags)
        param -= perturbation
        assert loss_after - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(1)
    model = Tagger.untrained(1, rng)

    def score_path(emissions, path):
        transition_scores = model.transitions[[0, *path], [*path, 0]]
        return (
            transition_scores.sum() + emissions[np.arange(len(path)), list(path)].sum()
        )

    for _ in range(30):
        model.transitions[:] = rng.normal(size=(3, 3))
        emissions = rng.normal(size=(200, 3)) + [2, 0, 0]
        best_path = max(
            itertools.product(range(3), repeat=5),
            key=lambda path: score_path(emissions, path),
        )
        assert tuple(viterbi(emissions[:5], model.transitions)) == best_path
        assert (
            model.best_path(emissions) == viterbi(emissions, model.transitions)
        ).all()


def test_exact_match_f1_on_held_out_spans(tagger):
    examples = label_excerpts([generate_text(n, 80) for n in range(1000, 1100)], seed=9)
    predictions = tagger.tag([text for text, _ in examples])
    expected = {(i, span) for i, (_, spans) in enumerate(examples) for span in spans}
    actual = {(i, span) for i, spans in enumerate(predictions) for span in spans}
    assert 2 * len(actual & expected) / (len(actual) + len(expected)) > 0.85


def test_detects_spans_across_window_boundaries(tagger):
    filler = generate_text(3, 60)
    phone = "(415) 555-0132"
    texts = [f"{filler[:length]} {phone} {filler}" for length in range(170, 200)]
    for text, spans in zip(texts, tagger.tag(texts)):
        assert [(KINDS[kind], text[start:end]) for kind, start, end in spans] == [
            ("phone", phone)
        ]


def test_masking_changes_only_pii(spark, tagger):
    template = "{0} 😀 {1} {0} {2} {0} {3} {0} 1234567812345678 {0} password={4} {0}"
    pii_values = (
        "jo.doe@mail.example.org",
        "+1 (555) 010-9999",
        "(415) 555-0132",
        "9f3a77c01be24d58",
    )
    placeholders = ("[EMAIL]", "[PHONE]", "[PHONE]", "[SECRET]")
    clean_rows = [
        (n, generate_text(n, 300, "bb")) for n in range(2, 30)
    ] + EDGE_CASE_ROWS[:7]
    docs = documents(
        spark,
        [(1, template.format(generate_text(1, 900), *pii_values)), *clean_rows],
        "spans",
        "s",
    )
    rows = pii.mask_spans(pii.find_pii(docs, tagger)).collect()
    expected = [(1, template.format(generate_text(1, 900), *placeholders)), *clean_rows]
    assert [(row.doc_id, row.text) for row in rows] == expected
    assert pii.find_pii(documents(spark, []), tagger).collect() == []


def test_masks_overlapping_spans_with_one_placeholder(spark, tagger):
    tagged_df = pii.find_pii(
        documents(spark, [(1, "to root@10.1.2.3.example now")]), tagger
    )
    assert pii.mask_spans(tagged_df).first().text == "to [EMAIL] now"


def test_report_includes_all_pattern_spans(spark, data_root, tmp_path):
    sample_df = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select(
        "doc_id", "text"
    )
    texts = dict(sample_df.collect()) | {-1: None, -2: ""}
    documents(spark, texts.items()).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.personal_data_spans(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search(r"\d|@|AKIA", texts[row.doc_id])
