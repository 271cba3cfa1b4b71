"""Candidate generation for the document similarity join, using PartEnum signatures.

Documents with identical shingle sets are deduplicated into one node. Signatures are shuffled as
packed arrays. Nodes with too few shared signatures are dropped. Prefix filtering then keeps each
remaining node's rarest signatures, which still include one in common with every similar node.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    expr,
    size,
    struct,
    xxhash64,
)

from cobuy.errors import require_at_least
from cobuy.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    mix64,
    concat_ranges,
    row_sums,
    run_offsets,
)
from cobuy.llm.signatures import PartEnum, build_shingle_sets
from cobuy.llm.workers import text_chunks, with_text_columns
from cobuy.plans.arrow_tasks import Batches, map_batches
from cobuy.plans.joins import join_lookup, splittable_join
from cobuy.plans.ranking import top_per_group
from cobuy.plans.staging import StagedFrame, stage, stage_with_ids

# The two halves of a shingle set's digest.
DIGEST_COLUMNS = ["key", "check"]

# Use many buckets even for a small corpus, so that hash partitioning does not skew the tasks.
_MIN_BUCKETS = 128
_SIGNATURES_PER_BUCKET = 1 << 20
_SIGNATURES_PER_FLUSH = 1 << 20


@dataclass(frozen=True)
class Candidates:
    """Intermediate tables of the similarity join, built before any pair of sets is compared.

    Attributes:
        rows: each document's ``doc_id``, ``n_shingles`` and digest.
        nodes: each distinct non-empty set's ``node`` ID, digest, ``size``, number of
            ``copies`` and smallest ``doc_id``.
        postings: ``node``, ``size``, ``signature`` and the signature's ``centre``. Any two similar
            nodes share at least one signature in this table.
        sets: the ``shingles`` of each ``node`` that has postings, the most common ``centre`` among
            its signatures, and whether it is another node's centre (``is_centre``).
    """

    rows: StagedFrame
    nodes: StagedFrame
    postings: StagedFrame
    sets: StagedFrame

    def release(self) -> None:
        """Release all staged tables except ``rows``."""
        for table in (self.nodes, self.postings, self.sets):
            table.release()


def find_candidates(docs: DataFrame, width: int, threshold_percent: int) -> Candidates:
    """Find join candidates at ``threshold_percent``, using ``width``-word shingles of ``text``."""
    scheme = PartEnum(threshold_percent)
    require_at_least(1, width=width)
    texts = docs.selectExpr(
        "text", "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash"
    )
    digests = stage(with_digests(texts, "text", width, keep_text=False))
    first_row = F.min(struct(col("doc_id").isNull(), "doc_id", "text_hash"))
    nodes = stage_with_ids(
        digests.frame.filter("n_shingles > 0")
        .groupBy(*DIGEST_COLUMNS, col("n_shingles").alias("size"))
        .agg(
            count("*").alias("copies"),
            first_row["doc_id"].alias("doc_id"),
            first_row["text_hash"].alias("text_hash"),
        ),
        "node",
        shingles=F.sum("size"),
    )
    num_buckets = max(
        _MIN_BUCKETS, (nodes.metrics["shingles"] or 0) // _SIGNATURES_PER_BUCKET
    )
    candidates = _filter_by_shared_signatures(
        _find_shared_signatures(texts, width, scheme, num_buckets), nodes, scheme
    )
    postings = _build_prefix_postings(candidates.frame)
    candidates.release()
    return Candidates(
        digests,
        nodes,
        postings,
        _load_shingle_sets(postings.frame, nodes, texts, width),
    )


def with_digests(
    df: DataFrame, text_col: str, width: int, keep_text: bool = True
) -> DataFrame:
    """Add ``n_shingles`` and the shingle set digest, computed from ``text_col``."""

    def compute_digests(texts: pa.Array) -> list[pa.Array]:
        sets = build_shingle_sets(texts, width)
        return [pa.array(column) for column in (sets.sizes, sets.keys, sets.checks)]

    added_schema = "n_shingles long, key long, check long"
    return with_text_columns(
        df, text_col, compute_digests, added_schema, keep_text=keep_text
    )


def _find_shared_signatures(
    texts: DataFrame, width: int, scheme: PartEnum, num_buckets: int
) -> DataFrame:
    """Return ``owner`` (set key plus band bit) and ``signature`` for signatures shared by sets.

    A signature is shuffled as its bucket ID plus 32 more bits. Bucket size is bounded, so the false
    positive rate from this truncation stays low at any scale. Sets that match in their upper band
    also match in their own band, so a signature is dropped if its home bucket contains only
    upper-band entries for it.
    """

    def generate_signatures(batches: Batches) -> Batches:
        signatures, owners = [], []
        for chunk in text_chunks(batches):
            sets = build_shingle_sets(chunk.column(0), width)
            sets = sets.take(np.flatnonzero(sets.sizes))
            for band_bit in (0, 1):
                band_signatures, counts = scheme.sign(sets, band_bit)
                signatures.append(band_signatures)
                owners.append(np.repeat(sets.keys + band_bit, counts))
            if sum(map(len, owners)) >= _SIGNATURES_PER_FLUSH:
                yield from _pack_bucket_blocks(
                    np.concatenate(signatures), np.concatenate(owners), num_buckets
                )
                signatures, owners = [], []
        if owners:
            yield from _pack_bucket_blocks(
                np.concatenate(signatures), np.concatenate(owners), num_buckets
            )

    def filter_shared(blocks: pa.Table) -> pa.Table:
        low_bits, offsets = flatten_bytes(blocks["signatures"].combine_chunks())
        high_bits = np.repeat(blocks["home"].to_numpy() << 32, np.diff(offsets) // 4)
        signatures = high_bits + low_bits.view(np.uint32)
        owners = flatten_bytes(blocks["owners"].combine_chunks())[0].view(np.int64)
        indices, runs = _deduplicate_entries(
            _duplicate_indices(signatures), signatures, owners
        )
        has_own_band = row_sums(~owners[indices] & 1, runs) > 0
        is_salted = signatures[indices[runs[:-1]]] >> 32 != blocks["bucket"][0].as_py()
        indices = indices[
            np.repeat((np.diff(runs) > 1) & (has_own_band | is_salted), np.diff(runs))
        ]
        return pa.table({"owner": owners[indices], "signature": signatures[indices]})

    schema = "bucket long, home long, signatures binary, owners binary"
    blocks = map_batches(texts.select("text"), generate_signatures, schema)
    return blocks.groupBy("bucket").applyInArrow(
        filter_shared, "owner long, signature long"
    )


def _duplicate_indices(signatures: np.ndarray) -> np.ndarray:
    """Return the indices of signatures that occur more than once."""
    order = np.argsort(signatures)
    counts = np.diff(run_offsets(signatures[order]))
    return order[np.repeat(counts > 1, counts)]


def _deduplicate_entries(
    indices: np.ndarray, signatures: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct entries' indices, sorted by signature (own band first), and run offsets."""
    indices = indices[
        np.lexsort((owners[indices], owners[indices] & 1, signatures[indices]))
    ]
    is_first = np.ones(len(indices), bool)
    is_first[1:] = (np.diff(signatures[indices]) != 0) | (np.diff(owners[indices]) != 0)
    return indices[is_first], run_offsets(signatures[indices[is_first]])


def _pack_bucket_blocks(
    signatures: np.ndarray, owners: np.ndarray, num_buckets: int
) -> Batches:
    """Pack entries into blocks by bucket, salting hot signatures to avoid skew.

    Two owners are enough to show that a signature is shared, so at most two go to its home bucket.
    If there are more, all of them also go to one other bucket, chosen by a batch-specific salt.
    """
    signatures = (signatures % np.uint64(num_buckets << 32)).view(np.int64)
    home_mask = np.ones(len(signatures), bool)
    home_mask[duplicates := _duplicate_indices(signatures)] = False
    duplicates, runs = _deduplicate_entries(duplicates, signatures, owners)
    counts = np.diff(runs)
    home_mask[duplicates[concat_ranges(np.zeros_like(counts), counts) < 2]] = True
    hot_indices = duplicates[np.repeat(counts > 2, counts)]
    salts = 1 + mix64(
        (signatures[hot_indices] ^ owners.sum()).view(np.uint64)
    ) % np.uint64(num_buckets - 1)
    for selection, salt in ((home_mask, 0), (hot_indices, salts.astype(int))):
        home_buckets = signatures[selection] >> 32
        block_keys = (home_buckets + salt) % num_buckets * num_buckets + home_buckets
        order = np.argsort(
            block_keys.astype(np.min_scalar_type(num_buckets**2)), kind="stable"
        )
        offsets = run_offsets(block_keys[order])
        bucket, home_bucket = np.divmod(block_keys[order[offsets[:-1]]], num_buckets)
        yield pa.record_batch(
            {
                "bucket": bucket,
                "home": home_bucket,
                "signatures": to_binary_array(
                    signatures[selection][order].astype(np.uint32), offsets
                ),
                "owners": to_binary_array(owners[selection][order], offsets),
            }
        )


def _filter_by_shared_signatures(
    shared: DataFrame, nodes: StagedFrame, scheme: PartEnum
) -> StagedFrame:
    """Keep each node and band with enough shared ``signatures``; ``spare`` counts the excess."""
    owners = shared.groupBy("owner").agg(collect_set("signature").alias("signatures"))
    band_signatures = owners.selectExpr(
        "owner & -2 AS key", "owner & 1 AS upper", "signatures"
    )
    return stage(
        join_lookup(band_signatures, nodes.select("key", "node", "size"), "key")
        .withColumn("spare", size("signatures") - scheme.min_shared("size"))
        .filter("spare >= 0")
        .drop("key")
    )


def _build_prefix_postings(candidates: DataFrame) -> StagedFrame:
    """Return each candidate's ``spare + 1`` rarest signatures, each with its most central node.

    This is prefix filtering: under a global ordering, the first signature that two similar nodes
    share is in both prefixes. Signatures of widely quoted passages sort last and are pruned.
    """
    entries = candidates.selectExpr(
        "* EXCEPT (signatures)", "explode(signatures) AS signature"
    )
    # Centrality reflects the fraction of a node's signatures that are shared; a hash breaks ties.
    centrality = "bigint(1000 * spare / size) << 40 | xxhash64(node) >>> 24"
    signature_stats = entries.groupBy("signature").agg(
        expr("count(*) AS uses"), expr(f"max_by(node, {centrality}) AS centre")
    )
    return stage(
        splittable_join(entries, signature_stats, ["signature"], "inner")
        .groupBy("node", "upper", "size", "spare")
        .agg(
            expr("sort_array(collect_list(struct(uses, signature, centre))) AS ranked")
        )
        .selectExpr("node", "size", "inline(slice(ranked, 1, int(spare) + 1))")
        .filter("uses > 1")
        .drop("uses")
    )


def _load_shingle_sets(
    postings: DataFrame, nodes: StagedFrame, texts: DataFrame, width: int
) -> StagedFrame:
    """Recompute the ``shingles`` of each node that has postings from one representative text."""

    def compute_shingles(chunk: pa.Array) -> list[pa.Array]:
        sets = build_shingle_sets(chunk, width)
        return [to_list_array(sets.hashes.view(np.int64), sets.bounds)]

    centre_counts = postings.groupBy(
        "node", expr("nullif(centre, node) AS centre")
    ).count()
    most_common_centre = expr(
        "max(struct(centre IS NOT NULL, count, centre)).centre AS centre"
    )
    assignments = (
        centre_counts.groupBy("node")
        .agg(most_common_centre)
        .selectExpr(
            "stack(2, node, centre, false, centre, NULL, true) AS (node, centre, chosen)"
        )
        .groupBy("node")
        .agg(F.max("centre").alias("centre"), bool_or("chosen").alias("is_centre"))
    )
    id_hash = xxhash64("doc_id").alias("id_hash")
    node_lookup = stage(
        nodes.frame.join(assignments, "node").select(
            *assignments.columns, "text_hash", id_hash
        )
    )
    node_texts = join_lookup(
        texts.select("text", "text_hash", id_hash),
        node_lookup,
        ["text_hash", "id_hash"],
    ).select("text", *assignments.columns)
    sets = stage(
        with_text_columns(
            node_texts,
            "text",
            compute_shingles,
            "shingles array<long>",
            keep_text=False,
        )
    )
    has_duplicates = sets.rows > node_lookup.rows
    return (
        stage(top_per_group(sets.frame, "node", ["centre"], 1))
        if has_duplicates
        else sets
    )
