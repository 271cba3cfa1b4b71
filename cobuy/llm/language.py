"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword. One logistic classifier per bit scores hashed byte n-grams of
the full text. Loss-weighted decoding (Escalera, Pujol and Radeva, 2010) then selects the nearest
codeword, weighting each bit by its training accuracy for that language.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from cobuy.errors import require_at_least
from cobuy.llm.arrays import flatten_bytes
from cobuy.llm.learning import Adam, deterministic_uniform, sample_excerpt, softmax
from cobuy.llm.workers import with_text_columns
from cobuy.plans.joins import join_lookup
from cobuy.plans.staging import stage

UNDETERMINED = "und"

_FEATURE_BITS = 14
_MAX_NGRAM_LENGTH = 4
_EXCERPT_CHARS = 1200
_SNIPPET_WORDS = (1, 2, 4, 12)
_EPOCHS = 3
_MIN_STEPS = 200
_BATCH_ROWS = 64

# Keep letters and non-ASCII bytes; map ASCII digits, punctuation and whitespace to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8
)

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted ECOC language classifier.

    ``codewords`` and ``trust`` have one row per language; ``weights`` has one column per bit.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Compute the weighted logistic loss of each row of bit margins against each codeword."""
        pos_loss = np.logaddexp(0, -margins)
        neg_loss = np.logaddexp(0, margins)
        is_positive = self.codewords > 0
        return (
            pos_loss @ (self.trust * is_positive).T
            + neg_loss @ (self.trust * ~is_positive).T
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert bit margins to a probability for each language.

        Two codewords differ in about half of their bits, so twice the difference of their losses
        is the mean log-odds of the differing bits.
        """
        return softmax(-2 * self.losses(margins.astype(np.float64)))


def fit_language_model(
    labelled: DataFrame,
    *,
    per_language: int = 1500,
    max_examples: int = 24_000,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with no label or no letters.

    The classifiers are fitted on a bounded, stratified sample, drawn from all rows by text hash. It
    holds one excerpt from each of about ``per_language`` rows per language, capped at
    ``max_examples`` in total.
    """
    require_at_least(1, per_language=per_language, max_examples=max_examples)
    language_counts = stage(labelled.groupBy("lang").agg(count("*").alias("size")))
    sample = (
        join_lookup(labelled.select("lang", "text"), language_counts, "lang")
        .select(
            "lang",
            sample_excerpt(col("text"), _EXCERPT_CHARS),
            deterministic_uniform(seed, "text") * col("size"),
        )
        .toDF("lang", "text", "place")
        .filter((col("place") < per_language) & col("text").rlike(r"\p{L}"))
        .distinct()
        .orderBy("place", "lang")
        .limit(max_examples)
    )
    return _fit(
        [(row.lang, row.text) for row in sample.collect()], np.random.default_rng(seed)
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, *, min_lead: float = 0.2
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` based on each row's full ``text``.

    Texts are classified independently. A text is ambiguous if its top two scores differ by less
    than ``min_lead``; ties are broken alphabetically by language. If the text is null or has no
    letters, or the model was trained without labels, the result is ``und`` with score 0 and is
    marked ambiguous. All rows are preserved; existing columns with the output names are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> list[pa.Array]:
        local_model = broadcast_model.value
        scores = np.zeros((len(texts), len(local_model.languages) + 2))
        has_letters = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        if local_model.languages and has_letters.true_count:
            margins = _margins(
                ngram_features(texts.filter(has_letters)), local_model.weights
            )
            scores[has_letters.to_numpy(zero_copy_only=False), 2:] = local_model.decode(
                margins
            )
        second_score, top_score = np.sort(scores)[:, -2:].T
        labels = pa.array([UNDETERMINED, UNDETERMINED, *local_model.languages])
        is_ambiguous = (top_score - second_score < min_lead) | (top_score == 0)
        return [
            labels.take(scores.argmax(1)),
            pa.array(top_score),
            pa.array(is_ambiguous),
        ]

    added_schema = "lang_pred string, score double, ambiguous boolean"
    return with_text_columns(docs, "text", predict, added_schema)


def make_codewords(num_classes: int, rng: np.random.Generator) -> np.ndarray:
    """Generate one codeword of +1 and -1 per language, with large pairwise Hamming distances.

    For up to seven languages, use an exhaustive code with one bit per binary partition. Otherwise,
    pick the best-separated of a set of random codes with ``ceil(10 * log2(num_classes))`` bits.
    """
    if num_classes <= 7:
        splits = np.arange(1, max(2, 2 ** max(0, num_classes - 1)))
        return np.where(splits >> np.arange(num_classes)[:, None] & 1, 1, -1).astype(
            np.float32
        )
    balanced_signs = np.resize(np.float32([1, -1]), num_classes)
    columns = np.tile(balanced_signs[:, None], math.ceil(10 * math.log2(num_classes)))
    codes = (rng.permuted(columns, axis=0) for _ in range(200))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_classes, 1)].max()
    )


def ngram_features(texts: pa.Array) -> list[Features]:
    """Return each text's n-gram hash buckets and the square roots of their relative frequencies."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    data, offsets = flatten_bytes(padded)
    data = _BYTE_NORMALIZATION_TABLE[data]
    is_space = data == 32
    is_repeated_space = np.append(False, is_space[1:] & is_space[:-1])
    is_repeated_space[offsets[:-1]] = False
    offsets = offsets - np.searchsorted(np.flatnonzero(is_repeated_space), offsets)
    ngrams = unigrams = data[~is_repeated_space].astype(np.uint32)

    buckets = []
    for shift in range(_MAX_NGRAM_LENGTH):
        if shift:
            ngrams = ngrams[:-1] << 8 | unigrams[shift:]
        buckets.append(
            (ngrams * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS).astype(np.uint16)
        )

    features = []
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        text_buckets = np.concatenate(
            [b[start : max(start, stop - i)] for i, b in enumerate(buckets)]
        )
        counts = np.bincount(text_buckets)
        indices = np.flatnonzero(counts > 0)
        frequencies = counts[indices].astype(np.float32) / len(text_buckets)
        features.append((indices.astype(np.uint16), np.sqrt(frequencies)))
    return features


def _margins(features: Sequence[Features], weights: np.ndarray) -> np.ndarray:
    return np.array([values @ weights.take(indices, 0) for indices, values in features])


def _fit(examples: list[tuple[str, str]], rng: np.random.Generator) -> LanguageModel:
    languages = sorted({lang for lang, _ in examples})
    codewords = make_codewords(len(languages), rng)
    if not examples:
        return LanguageModel([], codewords, np.zeros((0, 1), np.float32), codewords)
    examples = [
        (lang, snippet)
        for lang, text in examples
        for snippet in _sample_snippets(text, rng)
    ]
    labels = np.searchsorted(languages, [lang for lang, _ in examples])
    texts = pa.array([text for _, text in examples])
    features = [
        f
        for i in range(0, len(texts), 4096)
        for f in ngram_features(texts[i : i + 4096])
    ]
    weights = _fit_bit_classifiers(features, labels, codewords, rng)

    is_correct = _margins(features, weights) * codewords[labels] > 0
    accuracy = (
        np.array([is_correct[labels == i].mean(0) for i in range(len(languages))])
        + 1e-6
    )
    return LanguageModel(
        languages, codewords, weights, accuracy / accuracy.sum(1, keepdims=True)
    )


def _sample_snippets(text: str, rng: np.random.Generator) -> list[str]:
    """Return the text plus short random word spans, which reduce classifier overconfidence."""
    words = text.split()
    starts = rng.integers(len(words), size=len(_SNIPPET_WORDS))
    return [text, *(" ".join(words[i : i + n]) for i, n in zip(starts, _SNIPPET_WORDS))]


def _fit_bit_classifiers(
    features: list[Features],
    labels: np.ndarray,
    codewords: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit logistic regressions for all bits at once, using class-balanced sampling."""
    weights = np.zeros((1 << _FEATURE_BITS, codewords.shape[1]), np.float32)
    optimizer = Adam([weights])
    num_steps = max(_MIN_STEPS, _EPOCHS * len(labels) // _BATCH_ROWS)
    sample_weights = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(labels), (num_steps, _BATCH_ROWS), p=sample_weights / sample_weights.sum()
    )
    inputs = np.zeros((_BATCH_ROWS, len(weights)), np.float32)
    for step, batch in enumerate(batches):
        inputs.fill(0)
        for row, example_index in zip(inputs, batch):
            indices, values = features[example_index]
            row[indices] = values
        targets = codewords[labels[batch]]
        margin_grads = -targets * (1 - np.tanh(targets * (inputs @ weights) / 2)) / 2
        optimizer.step(
            [inputs.T @ margin_grads + 1e-5 * weights], 0.1 * (1 - step / num_steps)
        )
    return weights
