"""Approximate nearest neighbour search over balanced posting lists (Chen et al., 2021).

Each vector is assigned to its nearest centroid, and boundary vectors are replicated across several
lists. A query searches a centroid graph, keeps the centroids within a given ratio of the nearest
distance, and scans their lists exactly. Lists and queries are joined in blocks of bounded size, so
large or frequently probed lists are spread across many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    explode,
    pmod,
    struct,
    xxhash64,
)

from cobuy.errors import require_at_least
from cobuy.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    run_offsets,
)
from cobuy.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    nearest_centroids,
    squared_distances,
)
from cobuy.llm.learning import deterministic_uniform
from cobuy.llm.workers import task_count
from cobuy.plans.arrow_tasks import Batches, map_batches
from cobuy.plans.joins import join_lookup
from cobuy.plans.ranking import top_per_group
from cobuy.plans.staging import StagedFrame, stage, stage_with_ids

_MATCH_SCHEMA = "query long, query_id long, row long, vec_id long, score double"
_VALUES_PER_BLOCK = 1 << 16
_VALUES_PER_TASK = 1 << 25
_REPLICA_CANDIDATES = 12


@dataclass(frozen=True)
class IndexSettings:
    """Index build settings. Only centroid fitting is sampled, up to ``sample_numbers`` scalars.

    A vector is assigned to up to ``replicas`` lists whose centroids are within ``boundary_ratio``
    times its nearest centroid distance. Once ``max_lists`` is reached, lists exceed ``list_size``.
    """

    list_size: int = 96
    max_lists: int = 16_384
    sample_numbers: int = 1 << 23
    replicas: int = 4
    boundary_ratio: float = 1.1
    seed: int = 0


class ProbeSettings(NamedTuple):
    """Of ``width`` candidate lists, probe those within ``ratio`` times the nearest distance."""

    width: int
    ratio: float


@dataclass(frozen=True)
class VectorIndex:
    """Inverted index of vectors.

    ``postings`` holds blocks of ``members`` per ``list``. ``residents`` counts each list's primary
    assignments, excluding replicas.
    """

    vectors: StagedFrame
    postings: DataFrame
    graph: Broadcast[CentroidGraph]
    residents: np.ndarray
    settings: IndexSettings

    @property
    def dimensions(self) -> int:
        return self.graph.value.centroids.shape[1]


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Build an index from ``vec_id`` and ``embedding``; other columns are ignored.

    Vectors that are null, all zero, or contain null or non-finite values are dropped. Shorter ones
    are zero-padded. Rows are indexed independently, even with null or duplicate ids.
    """
    require_at_least(1, list_size=settings.list_size, replicas=settings.replicas)
    dtype = (
        "float" if dict(embeddings.dtypes)["embedding"] == "array<float>" else "double"
    )
    valid_vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", f"cast(embedding AS array<{dtype}>) AS vector"
    ).filter(
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    vectors = stage_with_ids(valid_vectors, "row", dimensions=F.max(F.size("vector")))
    dimensions = vectors.metrics["dimensions"] or 1
    pad_expr = f"concat(vector, array_repeat({dtype}(0), {dimensions} - size(vector))) AS vector"
    vectors = vectors.select("row", "vec_id", pad_expr)

    sample = _sample(
        vectors, max(1, settings.sample_numbers // dimensions), settings.seed
    )
    points = (
        _to_matrix(sample["vector"], dimensions)
        if len(sample)
        else np.zeros((1, dimensions))
    )
    num_lists = min(
        settings.max_lists,
        len(points),
        math.ceil(vectors.rows / settings.list_size) or 1,
    )
    centroids = fit_balanced_centroids(
        points, num_lists, np.random.default_rng(settings.seed)
    )
    graph = embeddings.sparkSession.sparkContext.broadcast(
        CentroidGraph.build(centroids)
    )

    assignments = stage(
        _with_lists(
            vectors.frame,
            lambda block: _assign_to_lists(block, graph.value.centroids, settings),
        )
    ).frame
    primary_counts = np.zeros(len(centroids), np.int64)
    for list_id, count in assignments.groupBy(col("lists")[0]).count().collect():
        primary_counts[list_id] = count
    return VectorIndex(
        vectors,
        stage(_build_posting_blocks(assignments, dimensions)).frame,
        graph,
        primary_counts,
        settings,
    )


def search(
    index: VectorIndex, queries: StagedFrame, k: int, probe_settings: ProbeSettings
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the ``k`` nearest rows found.

    ``queries`` are rows of ``index.vectors``; self-matches are excluded. The score is the exact
    Euclidean distance in double precision. Ties are broken by ascending id, nulls last.
    Each query probes enough lists to cover ``k`` other rows, or all lists if there are fewer rows.
    """
    ranked = _rank_matches(_matches(index, queries, k, probe_settings), k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def tune_probe_settings(
    index: VectorIndex,
    queries: StagedFrame,
    k: int,
    *,
    recall: float = 0.97,
    max_queries: int = 256,
) -> ProbeSettings:
    """Choose probe settings that achieve the target ``recall`` on a sample of the queries.

    Ground truth is computed by brute force over all rows. The allowed recall loss is split evenly
    between width and ratio.
    """
    sample = _sample(queries, max_queries, index.settings.seed + 1)
    ground_truth = stage(_exact_matches(index, sample, k).select("query", "row"))
    pairs = (
        join_lookup(index.vectors.frame, ground_truth, "row").orderBy("query").toArrow()
    )
    graph = index.graph.value
    if not len(pairs):
        return ProbeSettings(1, 1.0)
    assignments = _assign_to_lists(
        _to_matrix(pairs["vector"], index.dimensions), graph.centroids, index.settings
    )
    sq_dists = squared_distances(
        _to_matrix(sample["vector"], index.dimensions), graph.centroids
    )
    dists_by_query = dict(zip(sample["row"].to_pylist(), np.sqrt(sq_dists)))
    required_settings = []
    for query, list_ids in zip(pairs["query"].to_pylist(), assignments.to_pylist()):
        dists = dists_by_query[query]
        radius = dists[list_ids].min()
        required_settings.append(
            (np.count_nonzero(dists <= radius), radius / max(dists.min(), 1e-300))
        )
    width, ratio = np.quantile(
        required_settings, (1 + recall) / 2, axis=0, method="higher"
    )
    return ProbeSettings(
        max(int(width), _REPLICA_CANDIDATES), max(1.0, float(ratio)) * (1 + 1e-6)
    )


def measure_recall(
    index: VectorIndex,
    queries: StagedFrame,
    results: DataFrame,
    k: int,
    *,
    max_queries: int = 256,
) -> float:
    """Estimate the recall of ``results`` against brute-force search on a sample of the queries.

    Any row at least as close as the farthest true neighbour counts as a hit. Returns 1 if there are
    no neighbours to evaluate.
    """
    sample = _sample(queries, max_queries, index.settings.seed + 2)
    thresholds = (
        _exact_matches(index, sample, k)
        .groupBy("query_id")
        .agg(F.max("score").alias("limit"))
    )
    hit_rate = join_lookup(results, stage(thresholds), "query_id").selectExpr(
        "avg(int(score <= limit))"
    )
    recall = hit_rate.first()[0]
    return 1.0 if recall is None else recall


def _sample(vectors: StagedFrame, size: int, seed: int) -> pa.Table:
    """Sample up to ``size`` rows by hash, filtering first to avoid sorting the full input."""
    sample_key = deterministic_uniform(seed, "vec_id", "vector")
    return (
        vectors.frame.filter(sample_key * vectors.rows < 2 * size)
        .orderBy(sample_key)
        .limit(size)
        .toArrow()
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert to a float64 matrix for distances; storage and shuffles keep the input precision."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().astype(float).reshape(-1, dimensions)


def _assign_to_lists(
    vectors: np.ndarray, centroids: np.ndarray, settings: IndexSettings
) -> pa.ListArray:
    """Return each vector's posting list ids, nearest first.

    A candidate is pruned if its centroid is occluded by (lies behind) an already selected centroid
    relative to the vector, since a query probing it would also probe the selected list.
    """
    nearest, sq_dists = nearest_centroids(vectors, centroids, _REPLICA_CANDIDATES)
    selected = sq_dists <= settings.boundary_ratio**2 * sq_dists[:, :1]
    for rank in range(1, nearest.shape[1]):
        selected[:, rank] &= selected[:, :rank].sum(1) < settings.replicas
        rows = np.flatnonzero(selected[:, rank])
        deltas = centroids[nearest[rows, :rank]] - centroids[nearest[rows, rank, None]]
        occluded = (
            np.square(deltas).sum(2) + sq_dists[rows, :rank]
            < sq_dists[rows, rank, None]
        )
        selected[rows, rank] = ~(occluded & selected[rows, :rank]).any(1)
    return to_list_array(
        nearest[selected].astype(np.int32), lengths_to_offsets(selected.sum(1))
    )


def _with_lists(
    vectors: DataFrame, select_lists: Callable[[np.ndarray], pa.Array]
) -> DataFrame:
    def append_lists(batches: Batches) -> Batches:
        for batch in batches:
            dimensions = len(batch["vector"][0])
            block_size = max(1, _VALUES_PER_BLOCK // dimensions)
            for block in (
                batch.slice(start, block_size)
                for start in range(0, len(batch), block_size)
            ):
                yield block.append_column(
                    "lists", select_lists(_to_matrix(block["vector"], dimensions))
                )

    schema = f"row long, vec_id long, vector {dict(vectors.dtypes)['vector']}, lists array<int>"
    return map_batches(vectors.select("row", "vec_id", "vector"), append_lists, schema)


def _build_posting_blocks(assignments: DataFrame, dimensions: int) -> DataFrame:
    """Hash-partition each ``list`` into blocks of ``members``, with more blocks for longer lists."""
    entries = assignments.select(
        explode("lists").alias("list"), "row", "vec_id", "vector"
    )
    num_blocks = ceil(F.count("*") * dimensions / _VALUES_PER_BLOCK).alias("blocks")
    return (
        join_lookup(entries, stage(entries.groupBy("list").agg(num_blocks)), "list")
        .groupBy("list", pmod(xxhash64("row"), "blocks").alias("block"))
        .agg(collect_list(struct("row", "vec_id", "vector")).alias("members"))
    )


def _matches(
    index: VectorIndex, queries: StagedFrame, k: int, probe_settings: ProbeSettings
) -> DataFrame:
    require_at_least(1, k=k, width=probe_settings.width, ratio=probe_settings.ratio)
    graph = index.graph
    primary_counts = index.residents
    dimensions = index.dimensions

    def select_probe_lists(query: np.ndarray) -> np.ndarray:
        width = probe_settings.width
        while True:
            list_ids, dists = graph.value.search(query, width)
            min_lists = np.searchsorted(np.cumsum(primary_counts[list_ids]), k + 1) + 1
            if min_lists <= len(list_ids) or width >= len(primary_counts):
                return list_ids[
                    : max(min_lists, np.sum(dists <= probe_settings.ratio * dists[0]))
                ]
            width *= 2

    def probe(block: np.ndarray) -> pa.ListArray:
        return pa.array(list(map(select_probe_lists, block)), pa.list_(pa.int32()))

    def search_tiles(batches: Batches) -> Batches:
        for batch in batches:
            pairs = zip(batch["askers"], batch["members"])
            matches = [
                _find_nearest(a.values, b.values, k, dimensions) for a, b in pairs
            ]
            yield from _top_k_per_query(pa.concat_tables(matches), k).to_batches()

    probes = stage(_with_lists(queries.frame, probe), visits=F.sum(F.size("lists")))
    query_blocks = _build_posting_blocks(probes.frame, dimensions).toDF(
        "list", "turn", "askers"
    )
    query_block_keys = stage(query_blocks.select("list", "turn"))
    posting_block_keys = stage(index.postings.select("list", "block"))
    num_values = (index.vectors.rows + (probes.metrics["visits"] or 0)) * dimensions
    num_partitions = task_count(query_blocks.sparkSession, num_values, _VALUES_PER_TASK)
    tile_keys = ["list", "turn", "block"]
    query_side = join_lookup(query_blocks, posting_block_keys, "list").repartition(
        num_partitions, *tile_keys
    )
    posting_side = join_lookup(index.postings, query_block_keys, "list").repartition(
        num_partitions, *tile_keys
    )
    tiles = query_side.join(posting_side.hint("merge"), tile_keys)
    return map_batches(
        tiles.select("askers", "members"), search_tiles, _MATCH_SCHEMA
    ).distinct()


def _exact_matches(index: VectorIndex, queries: pa.Table, k: int) -> DataFrame:
    """Run a blockwise brute-force search over all rows for a bounded set of queries."""
    dimensions = index.dimensions
    query_block = queries.to_struct_array().combine_chunks() if len(queries) else None
    block_size = max(1, _VALUES_PER_BLOCK // dimensions)

    def search_batches(batches: Batches) -> Batches:
        for batch in batches if query_block is not None else ():
            candidates = batch.to_struct_array()
            starts = range(0, len(candidates), block_size)
            matches = [
                _find_nearest(
                    query_block, candidates[i : i + block_size], k, dimensions
                )
                for i in starts
            ]
            yield from _top_k_per_query(pa.concat_tables(matches), k).to_batches()

    return _rank_matches(
        map_batches(index.vectors.frame, search_batches, _MATCH_SCHEMA), k
    )


def _find_nearest(
    query_block: pa.StructArray, candidates: pa.StructArray, k: int, dimensions: int
) -> pa.Table:
    """Shortlist by matrix product with a rounding tolerance, then rescore with exact distances."""
    queries, vectors = (
        _to_matrix(side.field("vector"), dimensions)
        for side in (query_block, candidates)
    )
    sq_dists = squared_distances(queries, vectors)
    is_self_match = (
        query_block.field("row").to_numpy()[:, None]
        == candidates.field("row").to_numpy()
    )
    sq_dists[is_self_match] = np.inf
    kth = min(k, len(vectors)) - 1
    tolerance = 1e-12 * (np.square(queries).sum(1) + np.square(vectors).sum(1).max())
    thresholds = np.partition(sq_dists, kth)[:, kth] + tolerance
    query_idx, candidate_idx = np.nonzero(
        ~(sq_dists > thresholds[:, None]) & ~is_self_match
    )
    chunks = np.array_split(
        np.arange(len(query_idx)), 1 + len(query_idx) * dimensions // _VALUES_PER_BLOCK
    )
    scores = [
        np.linalg.norm(
            queries[query_idx[chunk]] - vectors[candidate_idx[chunk]], axis=1
        )
        for chunk in chunks
    ]
    shortlist = pa.table(
        {
            "query": query_block.field("row").take(query_idx),
            "query_id": query_block.field("vec_id").take(query_idx),
            "row": candidates.field("row").take(candidate_idx),
            "vec_id": candidates.field("vec_id").take(candidate_idx),
            "score": np.concatenate(scores),
        }
    )
    return (
        _top_k_per_query(shortlist, k)
        if len(query_idx) > k * len(queries)
        else shortlist
    )


def _top_k_per_query(matches: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` matches per query, deduplicating rows found in multiple lists."""
    ordered = matches.sort_by(
        [(name, "ascending") for name in ("query", "score", "vec_id", "row")]
    )
    queries = ordered["query"].to_numpy()
    rows = ordered["row"].to_numpy()
    unique_idx = np.union1d(run_offsets(queries), run_offsets(rows))[:-1]
    counts = np.diff(run_offsets(queries[unique_idx]))
    return ordered.take(unique_idx[concat_ranges(np.zeros_like(counts), counts) < k])


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        matches, "query", ["score", asc_nulls_last("vec_id"), "row"], k
    )
