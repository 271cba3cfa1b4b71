from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from cobuy.llm import quality, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    split_words,
)

CLEAN_ROWS = [
    (n, generate_text(n, 40 + 20 * n, lang), lang)
    for n in range(15)
    for lang in SYLLABLES
]

# Synthetic low-quality texts: excessive symbols, all caps, a keyword list and a table of numbers.
LOW_QUALITY_ROWS = [
    (101, generate_text(1, 200).replace(" ", "### "), "aa"),
    (102, generate_text(2, 200).upper(), "aa"),
    (
        103,
        " ".join(word for word in generate_text(3, 900).split() if len(word) > 4),
        "aa",
    ),
    (104, " ".join(str(n**2) for n in range(300)), None),
]


@pytest.fixture(scope="module")
def profiles(spark):
    return quality.fit_language_profiles(
        documents(
            spark, CLEAN_ROWS + LOW_QUALITY_ROWS + EDGE_CASE_ROWS, "word", "chars"
        )
    )


def compute_reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_base_metrics_match_brute_force(spark, profiles):
    rng = random.Random(2)
    parts = ["a ", "a ", "a ", "b ", "a\n", "<#>\r\n", " \n", "😀 \x0c"]
    random_rows = [(n, "".join(rng.choices(parts, k=3 * n))) for n in range(80)]
    docs = documents(
        spark,
        random_rows + EDGE_CASE_ROWS + LOW_QUALITY_ROWS,
        "words",
        "kept",
        "row",
        "p",
        "a.b",
    )
    rows = quality.evaluate_quality(docs, profiles).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert tuple(
            row[name] for name in quality.METRIC_COLUMNS[:6]
        ) == compute_reference_metrics(row.text)
        assert row.kept is False or (row.kept is True and not row.base_failed)
        assert row.words == row.row == row["a.b"] == "theirs"


def test_rejects_only_low_quality_text_regardless_of_language_label(spark, profiles):
    mislabelled = [
        (200, generate_text(9, 900, "bb"), lang) for lang in ("aa", None, "it's new")
    ]
    rows = quality.evaluate_quality(
        documents(spark, CLEAN_ROWS + LOW_QUALITY_ROWS + mislabelled), profiles
    ).collect()
    assert [profile.lang for profile in sorted(profiles, key=lambda p: p.lang)] == [
        *SYLLABLES
    ]
    assert {row.doc_id for row in rows if not row.kept} == {101, 102, 103, 104}
    assert not any(row.base_failed for row in rows)
    assert {row.reference_lang for row in rows if row.doc_id == 200} == {"bb"}


def test_word_distance_matches_jensen_shannon(spark, profiles):
    row = quality.evaluate_quality(documents(spark, CLEAN_ROWS[-1:]), profiles).first()
    profile = next(profile for profile in profiles if profile.lang == row.lang)
    counts = [split_words(row.text).count(word) for word in profile.common_words]
    doc_probs = np.array([*counts, row.n_words - sum(counts)]) / row.n_words
    ref_probs = np.array(profile.word_shares)
    entropy = [
        -(p[p > 0] * np.log2(p[p > 0])).sum()
        for p in ((doc_probs + ref_probs) / 2, doc_probs, ref_probs)
    ]
    assert row.word_distance**2 == pytest.approx(
        entropy[0] - (entropy[1] + entropy[2]) / 2
    )


@pytest.mark.parametrize(
    "names", [["doc_id"], ["doc_id", "lang"], ["source", "lang", "a.b"]]
)
def test_supports_selecting_any_passthrough_columns(spark, profiles, tmp_path, names):
    documents(spark, CLEAN_ROWS, "source", "a.b").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    quoted_cols = [f"`{name}`" for name in names]
    rows = (
        quality.evaluate_quality(docs, profiles)
        .select(*quoted_cols, *quality.METRIC_COLUMNS)
        .collect()
    )
    assert sorted(row[: len(names)] for row in rows) == sorted(
        docs.select(*quoted_cols).collect()
    )


def test_query_plan_has_no_python_udf_or_shuffle(spark, profiles, capsys):
    quality.evaluate_quality(documents(spark, CLEAN_ROWS), profiles).where(
        "kept"
    ).explain()
    assert not re.search("Exchange|Python|Arrow|Pandas", capsys.readouterr().out)


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 50), None)]])
def test_handles_unlabelled_corpora(spark, rows):
    docs = documents(spark, rows)
    scored_df = quality.evaluate_quality(docs, quality.fit_language_profiles(docs))
    assert [row.kept for row in scored_df.collect()] == [True] * len(rows)


def test_quality_filter_agrees_with_sample_labels(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    labels_df = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored_df = (
        queries.document_quality(spark, sf_dir)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(
        scored_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.2
