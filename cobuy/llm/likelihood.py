"""Language-model scoring of documents by marginal likelihood over all subword segmentations.

Each text is ASCII-lowercased, split into words and terminated with an EOS token. A unigram model
over an existing SentencePiece vocabulary sums over all segmentations of a word using the forward
algorithm in log space. Pieces never span words, so each distinct word in the corpus is scored once,
and a document's log probability is the sum over its words.

The word table grows with the corpus and stays distributed. To avoid join skew from hot keys, the
most frequent words are looked up in a size-limited broadcast and only the rest are joined.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
    when,
)

from cobuy.errors import require_at_least
from cobuy.llm.arrays import to_list_array, row_sums, split_words
from cobuy.llm.lattice import Lattice, load_vocabulary
from cobuy.llm.workers import text_chunks, with_text_columns
from cobuy.plans.arrow_tasks import Batches, map_batches
from cobuy.plans.joins import join_lookup
from cobuy.plans.staging import StagedFrame, stage, stage_with_ids

_COUNTING_CHUNK_BYTES = 8 << 20
_LATTICE_CHUNK_BYTES = 1 << 18

# Strength of the prior given by the vocabulary's scores, as an average pseudocount per piece.
_PRIOR_COUNT = 0.1

_SUM_COLUMNS = ("n_known", "base_score", "score")


@dataclass(frozen=True)
class CorpusModel:
    """Fitted model. ``words`` holds each ``word``, its count (``uses``) and its score terms."""

    words: StagedFrame
    train_tokens: int
    end_token: dict[str, float]
    piece_log_probs: np.ndarray


def fit_corpus_model(
    docs: DataFrame, model_file: str, *, adapt_steps: int = 1
) -> CorpusModel:
    """Fit on the rows where ``held_out`` is not true, then score every word in ``text``.

    Piece probabilities are initialized from the vocabulary's scores and re-estimated from expected
    training counts for ``adapt_steps`` EM iterations; 0 leaves them unchanged. The base model gives
    a token with count ``c`` the smoothed probability ``(c + 0.5) / (N + 0.5 (V + 1))``.
    """
    require_at_least(0, adapt_steps=adapt_steps)
    is_eos = col("word").isNull()
    word_counts = stage(
        _word_counts(docs),
        tokens=F.sum("train_uses"),
        kinds=count_if(col("train_uses") > 0),
        ends=F.sum(when(is_eos, col("train_uses"))),
    )
    num_tokens, num_types, num_eos = (
        word_counts.metrics[name] or 0 for name in ("tokens", "kinds", "ends")
    )
    words = word_counts.frame.filter(~is_eos)

    vocabulary = load_vocabulary(model_file)
    log_probs = vocabulary.log_probs
    for _ in range(adapt_steps):
        counts = _expected_piece_counts(words, model_file, log_probs)
        counts[vocabulary.end_id] += num_eos
        counts += _PRIOR_COUNT * len(counts) * np.exp(vocabulary.log_probs)
        log_probs = np.log(
            counts / counts.sum(), out=np.full(len(counts), -np.inf), where=counts > 0
        )

    def score_words(chunk: pa.Array) -> list[pa.Array]:
        lattice = _word_lattice(model_file, chunk)
        return [pa.array(lattice.marginals(lattice.forward(log_probs)) / math.log(10))]

    normalizer = num_tokens + 0.5 * (num_types + 1)
    scored_words = stage(
        with_text_columns(words, "word", score_words, "score double").select(
            "word",
            "uses",
            (col("train_uses") > 0).cast("long").alias("n_known"),
            log10((col("train_uses") + 0.5) / normalizer).alias("base_score"),
            "score",
        )
    )
    word_counts.release()
    eos_score = float(log_probs[vocabulary.end_id]) / math.log(10)
    eos_terms = dict(
        zip(
            _SUM_COLUMNS,
            (int(num_eos > 0), math.log10((num_eos + 0.5) / normalizer), eos_score),
        )
    )
    return CorpusModel(scored_words, num_tokens, eos_terms, log_probs)


def score_documents(
    docs: DataFrame, model: CorpusModel, *, head_bytes: int = 12 << 20
) -> DataFrame:
    """Score training or held-out documents from the corpus that ``model`` was fitted on.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, and the log10
    probabilities ``base_score`` (word model) and ``score`` (subword lattice). Null or blank text is
    scored as a single EOS token. Rows are scored independently, even with null or duplicate ids,
    and other columns are ignored. ``head_bytes`` limits the broadcast size and does not affect the
    result.
    """
    head_broadcast = docs.sparkSession.sparkContext.broadcast(
        _frequent_words(model.words.frame, head_bytes)
    )

    def score_head_words(batches: Batches) -> Batches:
        head_words = head_broadcast.value["word"].combine_chunks().cast(pa.string())
        values = {
            name: np.append(head_broadcast.value[name].to_numpy(), 0)
            for name in _SUM_COLUMNS
        }
        for chunk in text_chunks(batches, _COUNTING_CHUNK_BYTES):
            words = split_words(pc.ascii_lower(chunk.column(0)))
            head_indices = (
                pc.index_in(words.distinct, head_words).fill_null(-1).to_numpy()
            )
            codes = words.codes.astype(np.intp)
            tail_positions = np.flatnonzero((head_indices < 0)[codes])
            tail_words = words.distinct.take(codes[tail_positions])
            yield pa.record_batch(
                {
                    "doc_id": chunk.column(1),
                    "held_out": chunk.column(2),
                    "n_tokens": np.diff(words.bounds) + 1,
                    **{
                        n: row_sums(v[head_indices][codes], words.bounds)
                        for n, v in values.items()
                    },
                    "tail": to_list_array(
                        tail_words, np.searchsorted(tail_positions, words.bounds)
                    ),
                }
            )

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
        "score double, tail array<string>"
    )
    inputs = docs.select("text", col("doc_id").cast("long"), _is_held_out())
    head_scores = stage_with_ids(
        map_batches(inputs, score_head_words, schema), "row"
    ).frame
    tail_scores = (
        join_lookup(
            head_scores.select("row", explode("tail").alias("word")),
            model.words,
            "word",
        )
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"tail_{name}") for name in _SUM_COLUMNS))
    )
    n_known, base_score, score = (
        (col(name) + coalesce(f"tail_{name}", lit(0)) + model.end_token[name]).alias(
            name
        )
        for name in _SUM_COLUMNS
    )
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return head_scores.join(tail_scores, "row", "left").select(
        "doc_id", "held_out", "n_tokens", n_known, train_tokens, base_score, score
    )


def _is_held_out() -> Column:
    return col("held_out").eqNullSafe(True).alias("held_out")


def _word_counts(docs: DataFrame) -> DataFrame:
    """Count each ``word`` overall (``uses``) and in training (``train_uses``); null denotes EOS."""

    def count_words(batches: Batches) -> Batches:
        for chunk in text_chunks(batches, _COUNTING_CHUNK_BYTES):
            distinct, codes, offsets = split_words(pc.ascii_lower(chunk.column(0)))
            is_train = ~chunk.column(1).to_numpy(zero_copy_only=False)
            train_counts = np.bincount(
                codes[np.repeat(is_train, np.diff(offsets))], None, len(distinct)
            )
            yield pa.record_batch(
                {
                    "word": pa.concat_arrays([distinct, pa.nulls(1, distinct.type)]),
                    "uses": np.append(np.bincount(codes), len(is_train)),
                    "train_uses": np.append(train_counts, is_train.sum()),
                }
            )

    partial_counts = map_batches(
        docs.select("text", _is_held_out()),
        count_words,
        "word string, uses long, train_uses long",
    )
    return partial_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )


def _word_lattice(model_file: str, words: pa.Array) -> Lattice:
    space_prefixed = pc.binary_join_element_wise("", words.cast(pa.string()), " ")
    return Lattice(load_vocabulary(model_file), space_prefixed)


def _expected_piece_counts(
    words: DataFrame, model_file: str, log_probs: np.ndarray
) -> np.ndarray:
    def accumulate_counts(batches: Batches) -> Batches:
        counts = np.zeros(len(log_probs))
        for chunk in text_chunks(batches, _LATTICE_CHUNK_BYTES):
            lattice = _word_lattice(model_file, chunk.column(0))
            counts += lattice.expected_uses(
                log_probs, chunk.column(1).to_numpy().astype(float)
            )
        piece_ids = np.flatnonzero(counts)
        yield pa.record_batch({"piece": piece_ids, "uses": counts[piece_ids]})

    train_words = words.filter(col("train_uses") > 0).select("word", "train_uses")
    totals = (
        map_batches(train_words, accumulate_counts, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
    )
    piece_ids, counts = (column.to_numpy() for column in totals.toArrow().columns)
    return np.bincount(piece_ids, counts, len(log_probs)).astype(float)


def _frequent_words(words: DataFrame, byte_budget: int) -> pa.Table:
    """Collect the most frequent words within ``byte_budget``, using a power-of-two count cutoff."""
    frequency_bucket = floor(log2("uses"))
    bucket_sizes = (
        words.groupBy(frequency_bucket)
        .agg(F.sum(octet_length("word") + 4 + 8 * len(_SUM_COLUMNS)))
        .collect()
    )
    min_bucket = 64
    for bucket, size in sorted(bucket_sizes, reverse=True):
        byte_budget -= size
        if byte_budget < 0:
            break
        min_bucket = bucket
    return (
        words.filter(frequency_bucket >= min_bucket)
        .select("word", *_SUM_COLUMNS)
        .toArrow()
    )
