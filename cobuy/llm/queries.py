"""Queries that run the LLM operators with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, length, lit

from cobuy.llm import (
    language,
    likelihood,
    neighbours,
    packing,
    pii,
    quality,
    segmentation,
    sharding,
    similarity,
    token_files,
)
from cobuy.llm.pii_patterns import PATTERNS
from cobuy.llm.workers import get_vocabulary_path
from cobuy.plans.staging import materialize, new_scratch_path, stage
from cobuy.queries.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048
SHARDS = 40
NEIGHBOURS = 10


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into as few training sequences as possible and return the placements."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.split_into_pieces(
        docs, get_vocabulary_path(WORD_TOKENIZER), SEQUENCE_TOKENS
    )
    digests = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(digests, SEQUENCE_TOKENS)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and a position within it, balancing shards by byte size."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            (length(text_bytes).cast("long") + 16).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
        )
    )
    shard_key = ["doc_id", "text_crc32"]
    store = sharding.SlotMapStore(spark, new_scratch_path(spark, "slot-maps"))
    sharded_df = sharding.assign_shards(
        records, sharding.rebalance(records, store, SHARDS, key=shard_key)
    )
    return sharding.number_within_shards(
        sharded_df, ["virtual_slot", *shard_key], "slot"
    ).select(
        *records.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back a digest for each document."""
    output_dir = new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_dir, get_vocabulary_path(WORD_TOKENIZER), end_id=1
    )
    return token_files.read_document_digests(spark, output_dir)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, of=4)
    )
    model = language.fit_language_model(docs.filter(~col("held_out")))
    return language.identify_language(
        docs.select("doc_id", "held_out", "text"), model
    ).drop("text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the regex matches."""

    def serialize_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    regex_spans_sql = "filter(spans, s -> NOT s.learned)"
    return pii.find_pii(docs, pii.fit_pii_tagger(docs), keep_text=False).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({regex_spans_sql}, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERNS
        ),
        f"sha2({serialize_spans_sql(regex_spans_sql)}, 256) AS base_sha256",
        f"{serialize_spans_sql('spans')} AS spans",
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct segmentations per document and verify that each round-trips."""
    docs = read_table(spark, data_dir, "documents")
    samples = segmentation.sample_segmentations(
        docs, get_vocabulary_path(PIECE_MODEL), verify=True
    )
    return samples.withColumn("n_pieces", expr("length(ids) div 4"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates linked by at least 85% Jaccard similarity of four-word shingles."""
    return similarity.similarity_groups(
        read_table(spark, data_dir, "documents"), width=4, percent=85
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(1, of=5)
    )
    model = likelihood.fit_corpus_model(docs, get_vocabulary_path(PIECE_MODEL))
    return likelihood.score_documents(docs, model)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and pass/fail flags, using language profiles fitted on the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return quality.evaluate_quality(docs, quality.fit_language_profiles(docs)).drop(
        "text", "lang"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth embedding, with the measured recall."""
    index = neighbours.build_index(read_table(spark, data_dir, "embeddings"))
    queries = stage(index.vectors.frame.filter(col("vec_id") % 100 == 0))
    probe_settings = neighbours.tune_probe_settings(index, index.vectors, NEIGHBOURS)
    neighbours_df = materialize(
        neighbours.search(index, queries, NEIGHBOURS, probe_settings)
    )
    recall = neighbours.measure_recall(index, queries, neighbours_df, NEIGHBOURS)
    return neighbours_df.withColumn("measured_recall", lit(recall))


def in_fold(fold: int, *, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
