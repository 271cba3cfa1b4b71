"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the output of the previous one. That output is written to the cluster's shared
storage and read back, so losing an executor only requires recomputing part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, size, when

from cobuy.llm import language, packing, pii, quality, similarity
from cobuy.llm.queries import SEQUENCE_TOKENS, WORD_TOKENIZER
from cobuy.llm.workers import get_vocabulary_path
from cobuy.plans.staging import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out null, short and repetitive texts, and those that match no language profile."""
    profiles = quality.fit_language_profiles(docs)
    scored_df = quality.evaluate_quality(
        _alias_passthrough_columns(docs, "text", "lang"), profiles
    )
    return _restore_columns(scored_df.filter("kept"), docs)


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out texts with no letters or an ambiguous language, and fill in missing labels.

    If no document is labelled, there is no training data and the input is returned unchanged.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs
    predictions_df = language.identify_language(
        _alias_passthrough_columns(docs, "text", "lang"), model
    )
    unambiguous_df = predictions_df.filter("NOT ambiguous")
    return _restore_columns(
        unambiguous_df.withColumn("lang", coalesce("lang", "lang_pred")), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 80% on five-word shingles)."""
    return similarity.drop_near_duplicates(docs, width=5, percent=80)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for the modified texts."""
    tagged_df = pii.find_pii(
        _alias_passthrough_columns(docs, "text", "n_chars"), pii.fit_pii_tagger(docs)
    )
    masked_df = pii.mask_spans(tagged_df.withColumn("changed", size("spans") > 0))
    n_chars = when(col("changed"), length("text")).otherwise(col("n_chars"))
    return _restore_columns(masked_df.withColumn("n_chars", n_chars), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each a training sequence and offset."""
    pieces_df = packing.split_into_pieces(
        docs, get_vocabulary_path(WORD_TOKENIZER), SEQUENCE_TOKENS
    )
    packed_df = packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS
    )
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_clear_language),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    previous_staged = None
    for _, transform in STAGES:
        staged = stage(transform(spark, docs, sf_dir))
        if previous_staged:
            previous_staged.release()
        docs, previous_staged = staged.frame, staged
    return docs


def _alias_passthrough_columns(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Alias all columns except ``input_cols`` by position so operators cannot overwrite them."""
    indexed_cols = enumerate(docs.columns)
    return docs.toDF(
        *(name if name in input_cols else f"_{i}" for i, name in indexed_cols)
    )


def _restore_columns(df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Select the columns of ``original_df`` from ``df``, restoring their names and order."""
    indexed_cols = enumerate(original_df.columns)
    current_names = [
        f"_{i}" if f"_{i}" in df.columns else name for i, name in indexed_cols
    ]
    return df.select(*current_names).toDF(*original_df.columns)
