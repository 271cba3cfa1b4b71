"""PII detection and masking using regex patterns and a trained character-level tagger."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cobuy.errors import require_at_least
from cobuy.llm.learning import deterministic_uniform, sample_excerpt
from cobuy.llm.pii_labels import KINDS, label_excerpts
from cobuy.llm.pii_patterns import is_plausible, find_pattern_spans
from cobuy.llm.tagger import Span, Tagger, text_to_symbols, spans_to_tags
from cobuy.llm.workers import with_text_columns

_EXCERPT_CHARS = 500
_TRAINING_WINDOW = 80
_TRAINING_WINDOWS = 32
_TEXT_GAP = 32

_SPANS = "spans array<struct<kind: string, start: int, end: int, learned: boolean>>"
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "learned": pa.bool_()}
)


def train_tagger(
    examples: Sequence[tuple[str, list[Span]]], *, steps: int = 500, seed: int = 0
) -> Tagger:
    """Train a tagger on texts with ``(kind, start, end)`` spans; ``kind`` indexes ``KINDS``."""
    require_at_least(1, steps=steps, examples=len(examples))
    rng = np.random.default_rng(seed)
    padding = (_TEXT_GAP, 0)
    symbols = np.concatenate(
        [np.pad(text_to_symbols(text), padding) for text, _ in examples]
    )
    tags = np.concatenate(
        [np.pad(spans_to_tags(len(text), spans), padding) for text, spans in examples]
    )

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        # Avoid windows that truncate a span: partial spans are ambiguous and add label noise.
        valid_starts = np.flatnonzero(
            (tags == 0) & (np.roll(tags, 1 - _TRAINING_WINDOW) == 0)
        )
        while True:
            starts = rng.choice(
                valid_starts if len(valid_starts) else len(tags), _TRAINING_WINDOWS
            )
            indices = (np.arange(_TRAINING_WINDOW)[:, None] + starts) % len(tags)
            yield symbols[indices], tags[indices]

    tagger = Tagger.untrained(len(KINDS), rng)
    tagger.train(generate_batches(), steps)
    return tagger


def fit_pii_tagger(
    docs: DataFrame, *, max_examples: int = 2000, seed: int = 0
) -> Tagger:
    """Train a tagger on auto-labelled excerpts from at most ``max_examples`` ``text`` values.

    Rows are sampled from the whole corpus by text hash. Small corpora are oversampled, and an empty
    corpus falls back to synthetic data only.
    """
    require_at_least(1, max_examples=max_examples)
    sample_df = (
        docs.filter(deterministic_uniform(seed, "text") * docs.count() < max_examples)
        .select(sample_excerpt(col("text"), _EXCERPT_CHARS).alias("text"))
        .filter(col("text") != "")
        .distinct()
        .orderBy(deterministic_uniform(seed + 1, "text"))
        .limit(max_examples)
    )
    excerpts = [row.text for row in sample_df.collect()] or ["and so on " * 40]
    return train_tagger(
        label_excerpts(excerpts * (max_examples // len(excerpts)), seed), seed=seed
    )


def find_pii(docs: DataFrame, tagger: Tagger, *, keep_text: bool = True) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and exclusive ``end`` of each PII match in ``text``.

    Offsets are in code points, and spans are sorted by kind (in ``KINDS`` order), then by start.
    All regex spans are included. The tagger scans the full text and adds spans, flagged as
    ``learned``, that overlap no regex span and pass validation for their kind. Null or empty text
    has no spans. All rows are preserved, and an existing ``spans`` column is replaced.
    """

    def detect_spans(texts: pa.Array) -> list[pa.Array]:
        strings = texts.fill_null("").to_pylist()
        spans = map(
            _merge_spans, strings, find_pattern_spans(texts), tagger.tag(strings)
        )
        return [pa.array(list(spans), pa.list_(_SPAN_TYPE))]

    return with_text_columns(docs, "text", detect_spans, _SPANS, keep_text=keep_text)


def mask_spans(spans_df: DataFrame) -> DataFrame:
    """Replace each span in ``text`` with a placeholder such as ``[EMAIL]``, and drop ``spans``.

    Overlapping spans share the first span's placeholder. Texts without spans are unchanged.
    """
    mask_sql = """aggregate(
        array_sort(transform(spans, s -> struct(s.start, s.end, s.kind))),
        struct('' AS done, 0 AS reached),
        (so_far, s) -> struct(
            if(s.start < so_far.reached, so_far.done, concat(
                so_far.done,
                substring(text, so_far.reached + 1, s.start - so_far.reached),
                '[', upper(s.kind), ']')) AS done,
            greatest(so_far.reached, s.end) AS reached),
        so_far -> concat(so_far.done, substring(text, so_far.reached + 1)))"""
    return spans_df.withColumn(
        "text", expr(f"if(size(spans) > 0, {mask_sql}, text)")
    ).drop("spans")


def _merge_spans(
    text: str, certain: list[Span], tagged: list[Span]
) -> list[tuple[str, int, int, bool]]:
    covered = np.zeros(max((end for _, _, end in certain), default=0), bool)
    for _, start, end in certain:
        covered[start:end] = True
    spans = [(*span, False) for span in certain]
    for kind, start, end in tagged:
        if not covered[start:end].any() and is_plausible(KINDS[kind], text[start:end]):
            spans.append((kind, start, end, True))
    return [(KINDS[kind], *rest) for kind, *rest in sorted(spans)]
