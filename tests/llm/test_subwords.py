from __future__ import annotations

import math
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from cobuy.llm import likelihood, queries, segmentation
from cobuy.llm.lattice import Lattice, load_vocabulary
from cobuy.llm.workers import get_vocabulary_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words


@pytest.fixture(scope="module")
def model_file():
    return get_vocabulary_path(queries.PIECE_MODEL)


@cache
def processor() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_vocabulary_path(queries.PIECE_MODEL))


def enumerate_segmentations(escaped_text: str) -> list[tuple[int, ...]]:
    """List all segmentations by brute force. Spaces must already be escaped as U+2581."""
    if not escaped_text:
        return [()]
    model = processor()
    prefixes = [
        (size, (model.piece_to_id(escaped_text[:size]),))
        for size in range(1, len(escaped_text) + 1)
    ]
    if prefixes[0][1] == (model.unk_id(),):
        prefixes[0] = 1, tuple(
            model.piece_to_id(f"<0x{byte:02X}>") for byte in escaped_text[0].encode()
        )
    return [
        prefix + suffix
        for size, prefix in prefixes
        if prefix != (model.unk_id(),)
        for suffix in enumerate_segmentations(escaped_text[size:])
    ]


def compute_segmentation_weights(
    text: str, log_probs: np.ndarray
) -> dict[tuple[int, ...], float]:
    paths = enumerate_segmentations(f" {text}".replace(" ", "▁"))
    return {path: math.exp(log_probs[list(path)].sum()) for path in paths}


def unpack_token_ids(row) -> tuple[int, ...]:
    return tuple(np.frombuffer(row.ids, "<u4").tolist())


def test_lattice_marginals_and_expected_counts_match_brute_force(model_file):
    vocabulary = load_vocabulary(model_file)
    texts = ["there", "a  b,\nc", "Größe 𐍈", "there in"]
    lattice = Lattice(vocabulary, pa.array([f" {text}" for text in texts]))
    weights_per_text = [
        compute_segmentation_weights(text, vocabulary.log_probs) for text in texts
    ]
    marginals = lattice.marginals(lattice.forward(vocabulary.log_probs))
    assert marginals == pytest.approx(
        [math.log(sum(weights.values())) for weights in weights_per_text]
    )
    expected_counts = np.zeros(len(vocabulary.log_probs))
    for count, weights in enumerate(weights_per_text, 1):
        for path, weight in weights.items():
            np.add.at(
                expected_counts, list(path), count * weight / sum(weights.values())
            )
    assert np.allclose(
        lattice.expected_uses(vocabulary.log_probs, np.arange(1.0, 5)), expected_counts
    )
    assert np.exp(vocabulary.log_probs).sum() == pytest.approx(1)


def test_large_sample_returns_every_segmentation_once(spark, model_file):
    weights = compute_segmentation_weights(
        "the  é 𐍈", load_vocabulary(model_file).log_probs
    )
    docs = documents(spark, [(1, "the  é 𐍈")])
    rows = segmentation.sample_segmentations(docs, model_file, 500).collect()
    assert [row.rank for row in rows] == list(range(1, len(weights) + 1))
    probs = {path: weight / sum(weights.values()) for path, weight in weights.items()}
    assert {
        unpack_token_ids(row): math.exp(row.log_prob) for row in rows
    } == pytest.approx(probs)
    assert all(row.log_inclusion == 0 for row in rows)


def test_sample_distribution_matches_sampling_without_replacement(spark, model_file):
    text, num_docs = "ndha thea", 6000
    weights = compute_segmentation_weights(text, load_vocabulary(model_file).log_probs)
    probs = {path: weight / sum(weights.values()) for path, weight in weights.items()}
    docs = documents(spark, [(doc_id, text) for doc_id in range(num_docs)])
    rows = segmentation.sample_segmentations(docs, model_file, 2).collect()
    sample_counts = Counter((row.rank, unpack_token_ids(row)) for row in rows)
    total_odds = sum(prob / (1 - prob) for prob in probs.values())
    for path, prob in Counter(probs).most_common(6):
        second_draw_prob = prob * (total_odds - prob / (1 - prob))
        estimate = sum(
            math.exp(r.log_prob - r.log_inclusion)
            for r in rows
            if unpack_token_ids(r) == path
        )
        assert sample_counts[1, path] / num_docs == pytest.approx(prob, abs=0.02)
        assert sample_counts[2, path] / num_docs == pytest.approx(
            second_draw_prob, abs=0.02
        )
        assert estimate / num_docs == pytest.approx(prob, abs=0.025)


def test_samples_are_distinct_deterministic_and_round_trip(spark, model_file):
    rows = [
        *EDGE_CASE_ROWS[:5],
        *EDGE_CASE_ROWS[7:],
        (1, generate_text(1, 500, "cc")),
        (2, generate_text(1, 500, "cc")),
    ]
    docs = documents(spark, rows, "rank", "ids", "seed")
    samples = segmentation.sample_segmentations(docs, model_file)
    actual = samples.collect()
    coalesced_samples = segmentation.sample_segmentations(docs.coalesce(1), model_file)
    assert set(actual) == set(coalesced_samples.collect())
    assert len({row.ids for row in actual if row.doc_id in (1, 2)}) == 6
    assert {
        processor().decode(unpack_token_ids(row)) for row in actual if row.doc_id == 1
    } == {rows[-1][1]}
    decoded = segmentation.decode_pieces(samples, model_file).collect()
    assert {(row.doc_id, row.text) for row in decoded} == set(rows)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_sampled_segmentations_query_matches_input_documents(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.sampled_segmentations(spark, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in actual if row.rank == 1) == Counter(
        i for i, _ in rows
    )
    assert all(row.round_trips for row in actual)
    assert all(
        row.n_pieces == len(unpack_token_ids(row))
        for row in actual
        if row.ids is not None
    )


@pytest.mark.parametrize("head_bytes", [0, 300, 1 << 20])
def test_scores_match_brute_force(spark, model_file, head_bytes):
    rows = [
        *EDGE_CASE_ROWS[:7],
        *((n, f"The É the a\tan {'in ' * n}x{n % 3}") for n in range(12)),
    ]
    docs = documents(spark, rows, "word", "score", "row")
    docs = docs.withColumn("held_out", col("doc_id") % 3 == 2)
    model = likelihood.fit_corpus_model(docs, model_file)
    actual = likelihood.score_documents(docs, model, head_bytes=head_bytes).collect()

    tokenized_docs = [
        (i, i is not None and i % 3 == 2, [*split_words(t, True), None])
        for i, t in rows
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    probs = {None: math.exp(model.piece_log_probs[processor().eos_id()])}
    for word in {word for *_, tokens in tokenized_docs for word in tokens[:-1]}:
        probs[word] = sum(
            compute_segmentation_weights(word, model.piece_log_probs).values()
        )
    expected = [
        (
            *(
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
            ),
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
            sum(math.log10(probs[token]) for token in tokens),
        )
        for doc_id, held_out, tokens in tokenized_docs
    ]
    sorted_results = (
        sorted(result, key=lambda row: (row[0] or -1, row[2]))
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert actual_row[:5] == expected_row[:5]
        assert actual_row[5:] == pytest.approx(expected_row[5:])


def test_adaptation_improves_held_out_score_without_leakage(spark, model_file):
    def fit_and_score(held_out_text: str, steps: int) -> dict:
        rows = [
            *((n, generate_text(n, 200)) for n in range(1, 20)),
            *EDGE_CASE_ROWS[7:],
            (0, held_out_text),
        ]
        docs = documents(spark, rows).withColumn("held_out", col("doc_id") == 0)
        model = likelihood.fit_corpus_model(docs, model_file, adapt_steps=steps)
        return dict(
            likelihood.score_documents(docs, model).select("doc_id", "score").collect()
        )

    baseline = fit_and_score(generate_text(0, 200), 0)
    adapted = fit_and_score(generate_text(0, 200), 1)
    other_holdout = fit_and_score("zzz", 1)
    assert adapted[0] > baseline[0]
    assert adapted[1] == pytest.approx(other_holdout[1])


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_scoring_handles_corpus_without_words(spark, tmp_path, rows):
    documents(spark, rows, "held_out").write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.document_likelihoods(spark, str(tmp_path)).collect()
    assert [row[:5] for row in actual] == [(None, False, 1, 1, 1)] * len(rows)
