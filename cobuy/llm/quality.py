"""Document quality filtering based on distance from typical text in the same language.

Each document's character-class and common-word histograms are compared with its language profile
using Jensen-Shannon distance. All metrics are Spark SQL expressions, and evaluation requires no
shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from cobuy.errors import require_at_least
from cobuy.llm.columns import quoted
from cobuy.plans.ranking import top_per_group
from cobuy.plans.staging import materialize

# These patterns are stripped in order; remaining characters count as symbols. The first pattern is
# only an optimization: it removes most of a typical text in a few long matches.
_CHAR_CLASS_PATTERNS = {
    "plain": r"[a-z ]+",
    "small": r"[\p{Ll}\p{Lo}\p{Lm}\p{M}\x09-\x0D]+",
    "capitals": r"[\p{Lu}\p{Lt}]+",
    "punctuation": r"[.,;:'\"()\p{Pd}\p{Pi}\p{Pf}、。，]+",
    "digits": r"\p{N}+",
}
CHARACTER_CLASSES = (
    "spaces",
    "small letters",
    "capitals",
    "punctuation",
    "digits",
    "symbols",
)

# Maximum length of a language's common words: its most frequent alphabetic words, case-sensitive.
_COMMON_WORD_LETTERS = 6
_WORD = r"[^\x20\x09-\x0D]+"
_BREAK = r"[\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 8

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "reference_lang",
    "char_distance",
    "word_distance",
)


@dataclass(frozen=True)
class LanguageProfile:
    """A language's reference distributions; the last ``word_shares`` bin covers all other words."""

    lang: str | None
    char_shares: list[float]
    common_words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Histograms of short texts have high sampling variance, so each distance threshold is relaxed by
    ``noise`` times the expected divergence for the word count. The check is skipped for histograms
    with fewer than ``guard_chars`` characters or ``guard_words`` words.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.14
    max_word_distance: float = 0.18
    noise: float = 3.0
    guard_chars: int = 80
    guard_words: int = 30


def fit_language_profiles(
    docs: DataFrame,
    *,
    common_words: int = 16,
    min_words: int = 20,
    max_languages: int = 256,
) -> list[LanguageProfile]:
    """Fit a profile for each ``lang`` from all of its texts.

    Character shares are medians, for robustness to outliers, over texts with roughly ``min_words``
    words or more. Unlabelled rows get their own profile only if no row is labelled. Only the
    ``max_languages`` largest languages are profiled; the rest are evaluated against the nearest.
    """
    require_at_least(
        1, common_words=common_words, min_words=min_words, max_languages=max_languages
    )
    char_counts_df = _with_char_class_counts(
        docs.select("lang", "text").filter("text != ''")
    )
    medians = [
        f"median(round(classes[{i}] / chars, 3))" for i in range(len(CHARACTER_CLASSES))
    ]
    language_stats = (
        char_counts_df.filter(f"classes[0] + 1 >= {min_words}")
        .groupBy("lang")
        .agg(
            expr("sum(chars) AS chars"), expr(f"array({', '.join(medians)}) AS shares")
        )
        .orderBy(desc("chars"), "lang")
        .limit(max_languages)
        .collect()
    )
    language_stats = [
        row for row in language_stats if row.lang is not None
    ] or language_stats
    langs = [row.lang for row in language_stats]
    word_counts_df = materialize(
        docs.filter(
            col("lang").isNull() if langs == [None] else col("lang").isin(langs)
        )
        .selectExpr("lang", f"explode({_split_words_sql('text')}) AS word")
        .groupBy(
            "lang", expr(f"if(length(word) > {_COMMON_WORD_LETTERS}, '', word) AS word")
        )
        .agg(F.count("*").alias("uses"))
    )
    totals = dict(word_counts_df.groupBy("lang").sum("uses").collect())
    alphabetic_df = word_counts_df.filter(col("word").rlike(r"\A\p{L}+\z"))
    top_words = top_per_group(
        alphabetic_df, "lang", [desc("uses"), "word"], common_words
    ).collect()

    profiles = []
    for lang, _, shares in language_stats:
        lang_words = sorted(
            (row for row in top_words if row.lang == lang), key=lambda row: row.rank
        )
        counts, total_words = [row.uses for row in lang_words], totals.get(lang, 1)
        profiles.append(
            LanguageProfile(
                lang,
                [share / (sum(shares) or 1) for share in shares],
                [row.word for row in lang_words],
                [count / total_words for count in (*counts, total_words - sum(counts))],
            )
        )
    return profiles


def evaluate_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add ``METRIC_COLUMNS`` to every row, replacing existing columns with the same names.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` counts words covered by repeated 8-grams. Texts that are
    too short or too repetitive are flagged as ``base_failed``; null text has no words.

    Any other text is ``kept`` if both distances to its ``lang`` profile are within the thresholds.
    Since the label may be wrong, null or unknown, the check otherwise falls back to the nearest
    profile, with ties broken by language name. Without profiles, only the base rules apply.
    """
    passthrough_cols = docs.drop(*METRIC_COLUMNS).columns
    # Use separate columns: Spark fails to prune struct fields through a chain of generators.
    aliases = [f"carried_{i}" for i in range(len(passthrough_cols))]
    frame = docs.select(
        *map(quoted, passthrough_cols), coalesce("text", lit("")), "lang"
    )
    frame = _with_base_metrics(
        _with_char_class_counts(frame.toDF(*aliases, "text", "lang")), rules
    )

    profiles_sql = (
        f"from_json({_sql_string_literal(json.dumps([asdict(profile) for profile in profiles]))}, "
        "'array<struct<lang: string, char_shares: array<double>, "
        "common_words: array<string>, word_shares: array<double>>>')"
    )
    label_fit_sql = _nearest_profile_sql(
        f"filter({profiles_sql}, p -> p.lang = lang)", rules
    )
    frame = _with_columns_evaluated_once(
        frame, own=f"if(base_failed, NULL, {label_fit_sql})"
    )
    frame = _with_columns_evaluated_once(
        frame,
        fit=f"if(base_failed OR own.excess <= 1, own, {_nearest_profile_sql(profiles_sql, rules)})",
    )
    return frame.selectExpr(
        *aliases,
        *METRIC_COLUMNS[:6],
        "NOT base_failed AND coalesce(fit.excess <= 1, true) AS kept",
        "fit.lang AS reference_lang",
        "fit.char_distance",
        "fit.word_distance",
    ).toDF(*passthrough_cols, *METRIC_COLUMNS)


def _with_columns_evaluated_once(frame: DataFrame, **expressions: str) -> DataFrame:
    """Add columns that are evaluated once per row.

    Catalyst may inline a projected expression into a filter or a lambda, where it would be
    re-evaluated for every word. A generator acts as an optimization barrier.
    """
    fields = ", ".join(f"'{name}', {sql}" for name, sql in expressions.items())
    return frame.selectExpr("*", f"inline(array(named_struct({fields})))")


def _sql_string_literal(text: str) -> str:
    """Build a hex-encoded SQL string literal, safe for any quotes or session escape settings."""
    return f"string(X'{text.encode().hex()}')"


def _normalize_whitespace_sql(text: str) -> str:
    """Build SQL that replaces ASCII whitespace with spaces; ``replace`` is faster than a regex."""
    return reduce(
        lambda acc, code: f"replace({acc}, chr({code}), ' ')", range(9, 14), text
    )


def _split_words_sql(text: str) -> str:
    return f"array_remove(split({_normalize_whitespace_sql(text)}, ' '), '')"


def _with_char_class_counts(frame: DataFrame) -> DataFrame:
    """Add the text length (``chars``), per-class counts (``classes``) and remaining ``symbols``."""
    stripped_cols = ["text"]
    for name, pattern in _CHAR_CLASS_PATTERNS.items():
        strip_sql = (
            f"regexp_replace({stripped_cols[-1]}, {_sql_string_literal(pattern)}, '')"
        )
        stripped_cols.append(f"without_{name}")
        frame = _with_columns_evaluated_once(frame, **{stripped_cols[-1]: strip_sql})
    space_count_sql = "octet_length(text) - octet_length(replace(text, ' '))"
    break_count_sql = f"regexp_count(without_plain, {_sql_string_literal(_BREAK)})"
    frame = _with_columns_evaluated_once(
        frame, chars="length(text)", spaces=f"{space_count_sql} + {break_count_sql}"
    )
    lengths = [
        "chars",
        "chars - spaces",
        *(f"length({column})" for column in stripped_cols[2:]),
        "0",
    ]
    counts = [f"{before} - ({after})" for before, after in zip(lengths, lengths[1:])]
    return _with_columns_evaluated_once(
        frame, classes=f"array({', '.join(counts)})", symbols=stripped_cols[-1]
    )


def _with_base_metrics(frame: DataFrame, rules: QualityRules) -> DataFrame:
    ngram_size = _WINDOW_WORDS
    frame = _with_columns_evaluated_once(
        frame,
        words=_split_words_sql("text"),
        lines=f"filter(split(text, chr(10)), line -> line RLIKE {_sql_string_literal(_WORD)})",
    )
    # Hash a few words of each n-gram as a cheap prefilter that rules out most texts. Only texts
    # with duplicate hashes have their full n-gram strings sorted.
    starts_sql = f"if(size(words) < {ngram_size}, array(), sequence(1, size(words) - {ngram_size - 1}))"
    hash_args_sql = ", ".join(
        f"words[i + {offset - 1}]" for offset in (0, 2, ngram_size - 3, ngram_size - 1)
    )
    frame = _with_columns_evaluated_once(
        frame, hashes=f"transform({starts_sql}, i -> xxhash64({hash_args_sql}))"
    )
    frame = _with_columns_evaluated_once(
        frame,
        windows=f"""if(size(array_distinct(hashes)) = size(hashes), array(),
            sort_array(transform({starts_sql}, i ->
                struct(array_join(slice(words, i, {ngram_size}), ' ') AS run, i AS start))))""",
        ordered_lines="sort_array(lines)",
    )
    frame = _with_columns_evaluated_once(
        frame,
        repeats="""sort_array(filter(windows, (w, i) ->
            w.run = get(windows, i - 1).run OR w.run = get(windows, i + 1).run).start)""",
    )
    coverage_sql = f"(start, i) -> least({ngram_size}, start - get(repeats, i - 1))"
    frame = _with_columns_evaluated_once(
        frame,
        n_words="bigint(size(words))",
        word_chars="bigint(chars - spaces)",
        n_symbols=f"bigint(regexp_count(symbols, {_sql_string_literal(_SYMBOL)}))",
        n_dup_lines="""bigint(size(
            filter(ordered_lines, (line, i) -> line = get(ordered_lines, i - 1))))""",
        n_repeat_words=f"bigint({_array_sum_sql(f'transform(repeats, {coverage_sql})')})",
    )
    failed_sql = (
        f"n_words < {rules.min_words} "
        f"OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    return _with_columns_evaluated_once(frame, base_failed=failed_sql)


def _nearest_profile_sql(profiles_sql: str, rules: QualityRules) -> str:
    """Build SQL for the nearest profile; ``excess`` > 1 means a distance exceeds its threshold."""
    word_counts_sql = f"""transform({profiles_sql}, p -> struct(p, transform(
        p.common_words, word -> size(words) - size(array_remove(words, word))) AS uses))"""
    histogram_sql = f"array_append(c.uses, int(n_words - {_array_sum_sql('c.uses')}))"
    distances_sql = f"""transform({word_counts_sql}, c -> struct(
        c.p.lang AS lang,
        size(c.uses) + 1 AS bins,
        {_jensen_shannon_distance_sql("classes", "chars", "c.p.char_shares")} AS char_distance,
        {_jensen_shannon_distance_sql(histogram_sql, "n_words", "c.p.word_shares")} AS word_distance))"""

    def build_ratio_sql(
        distance: str, threshold: float, too_short: str, bins: str
    ) -> str:
        noise_sql = (
            f"{rules.noise}D * ({bins} - 1) / (8 * ln(2) * greatest(n_words, 1))"
        )
        return (
            f"if({too_short}, 0D, m.{distance} / sqrt({threshold**2}D + {noise_sql}))"
        )

    too_few_chars = f"chars < {rules.guard_chars}"
    too_few_words = f"n_words < {rules.guard_words}"
    char_ratio_sql = build_ratio_sql(
        "char_distance", rules.max_char_distance, too_few_chars, "size(classes)"
    )
    word_ratio_sql = build_ratio_sql(
        "word_distance", rules.max_word_distance, too_few_words, "m.bins"
    )
    return f"""array_min(transform({distances_sql}, m -> struct(
        greatest({char_ratio_sql}, {word_ratio_sql}) AS excess, m.lang, m.char_distance, m.word_distance)))"""


def _jensen_shannon_distance_sql(counts: str, total: str, shares: str) -> str:
    """Build SQL for the Jensen-Shannon distance (0 to 1) between a histogram and a distribution."""
    observed = f"(n / greatest({total}, 1))"
    expected = f"{shares}[bin]"
    kl_terms = [
        f"if({x} > 0, {x} * log2(2 * {x} / ({observed} + {expected})), 0D)"
        for x in (observed, expected)
    ]
    bin_terms_sql = f"transform({counts}, (n, bin) -> {' + '.join(kl_terms)})"
    return f"sqrt(greatest({_array_sum_sql(bin_terms_sql)} / 2, 0D))"


def _array_sum_sql(values: str) -> str:
    return f"aggregate({values}, 0D, (total, value) -> total + value)"
