"""Exact Jaccard matching within blocks of sets, using matrix products instead of enumerating pairs.

Each set belongs to a cluster (``star``) whose members are known to be connected. A block
(``circle``) takes the id of its main cluster; only sets outside that cluster need to be queried.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr

from cobuy.llm.workers import task_count
from cobuy.plans.joins import join_lookup
from cobuy.plans.staging import StagedFrame, stage

# Target total weight for one side of a tile. A set's weight is its size plus a fixed overhead.
_SIDE_WEIGHT = 1 << 18
_SET_WEIGHT = 2048
_SIDES_PER_TASK = 64
_COLUMNS_PER_PRODUCT = 2048


def find_links_in_blocks(
    members: StagedFrame, sets: StagedFrame, threshold_pct: int
) -> DataFrame:
    """Return edges between clusters that preserve the connectivity of all within-block links.

    ``members`` has ``circle``, ``node``, ``star`` and ``size``; ``sets`` has the ``shingles`` of
    each ``node``. Large blocks are split into a grid of tiles distributed across executors.
    """

    def merge_clusters(
        queries: pa.Table, candidates: pa.Table, adjacency: np.ndarray
    ) -> pa.Table:
        return _merge_linked_stars(
            adjacency, queries["star"].to_numpy(), candidates["star"].to_numpy()
        )

    return _compare_in_tiles(
        members, sets, threshold_pct, merge_clusters, "star long, other long"
    )


def count_degrees_in_blocks(
    members: DataFrame, sets: StagedFrame, threshold_pct: int
) -> DataFrame:
    """Return the weighted degree (``partners``) per ``node``: its neighbours' total ``copies``.

    Every member must be a singleton cluster. A pair of nodes that shares several blocks is counted
    only in the first.
    """

    def count_degrees(
        queries: pa.Table, candidates: pa.Table, adjacency: np.ndarray
    ) -> pa.Table:
        adjacency &= _intersection_sizes(queries, candidates, "earlier") == 0
        return pa.table(
            {
                "node": queries["star"],
                "partners": adjacency @ candidates["copies"].to_numpy(),
            }
        )

    # Remap block ids so they match no cluster id, which forces all members to be compared.
    members = members.withColumn("circle", -1 - col("circle"))
    preceding_window = (
        Window.partitionBy("node")
        .orderBy("circle")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    staged_members = stage(
        members.withColumn("earlier", collect_list("circle").over(preceding_window))
    )
    partial_degrees = _compare_in_tiles(
        staged_members, sets, threshold_pct, count_degrees, "node long, partners long"
    )
    return partial_degrees.groupBy("node").agg(F.sum("partners").alias("partners"))


def _compare_in_tiles(
    members: StagedFrame,
    sets: StagedFrame,
    threshold_pct: int,
    reduce_tile: Callable[[pa.Table, pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``reduce_tile`` with each tile's queries, candidates and cross-cluster adjacency."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        queries = tile.filter(tile["asks"])
        candidates = tile.filter(pc.invert(tile["asks"]))
        size_sums = queries["size"].to_numpy()[:, None] + candidates["size"].to_numpy()
        adjacency = (100 + threshold_pct) * _intersection_sizes(
            queries, candidates, "shingles"
        ) >= threshold_pct * size_sums
        adjacency &= (
            queries["star"].to_numpy()[:, None] != candidates["star"].to_numpy()
        )
        return reduce_tile(queries, candidates, adjacency)

    side_fraction = f"(size + {_SET_WEIGHT}) / {_SIDE_WEIGHT}"
    grids = stage(
        members.frame.groupBy("circle")
        .agg(
            expr(f"ceil(sum(if(star = circle, 0, {side_fraction}))) AS height"),
            expr(f"ceil(sum({side_fraction})) AS width"),
            expr("min(star) < max(star) AS mixed"),
        )
        .filter("mixed"),
        tiles=F.sum(col("height") * col("width") - 1),
    )
    member_sets = join_lookup(
        sets.frame, stage(join_lookup(members.frame, grids, "circle")), "node"
    )
    tiles_expr = """inline(
        transform(sequence(0, height - 1), row ->
            struct(row, pmod(xxhash64(node), width) AS column, false AS asks))
        || if(star = circle, array(), transform(sequence(0, width - 1), column ->
            struct(pmod(xxhash64(node), height) AS row, column, true AS asks))))"""
    estimated_sides = (
        2 * (grids.metrics["tiles"] or 0)
        + members.rows * 2 * _SET_WEIGHT / _SIDE_WEIGHT
    )
    tile_keys = ["circle", "row", "column"]
    return (
        member_sets.selectExpr(*members.frame.columns, "shingles", tiles_expr)
        .repartition(
            task_count(member_sets.sparkSession, estimated_sides, _SIDES_PER_TASK),
            *tile_keys,
        )
        .groupBy(*tile_keys)
        .applyInArrow(compare_tile, schema)
    )


def _intersection_sizes(
    queries: pa.Table, candidates: pa.Table, list_col: str
) -> np.ndarray:
    """Return pairwise intersection sizes of ``list_col``, valid only across different clusters."""
    lists = pa.concat_tables([queries, candidates])[list_col].combine_chunks()
    row_idx = lists.value_parent_indices().to_numpy()
    clusters = np.concatenate(
        [queries["star"].to_numpy(), candidates["star"].to_numpy()]
    )[row_idx]
    codes = lists.flatten().dictionary_encode().indices.to_numpy()

    cluster_by_code, is_shared, in_queries = np.zeros((3, len(codes)), np.int64)
    cluster_by_code[codes] = clusters
    is_shared[codes[clusters != cluster_by_code[codes]]] = in_queries[
        codes[row_idx < len(queries)]
    ] = 1
    is_relevant = is_shared & in_queries
    mask = is_relevant[codes] > 0
    row_idx = row_idx[mask]
    chunk_ids, col_idx = np.divmod(
        (np.cumsum(is_relevant) - 1)[codes[mask]], _COLUMNS_PER_PRODUCT
    )

    intersections = np.zeros((len(queries), len(candidates)))
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        in_chunk = chunk_ids == chunk_id
        incidence = np.zeros((len(lists), col_idx[in_chunk].max() + 1), np.float32)
        incidence[row_idx[in_chunk], col_idx[in_chunk]] = 1
        intersections += incidence[: len(queries)] @ incidence[len(queries) :].T
    return intersections


def _merge_linked_stars(
    adjacency: np.ndarray, row_clusters: np.ndarray, column_clusters: np.ndarray
) -> pa.Table:
    """Map each cluster to the smallest id in its tile-local connected component, omitting roots."""
    clusters, codes = np.unique(
        np.concatenate([row_clusters, column_clusters]), return_inverse=True
    )
    row_codes, column_codes = np.split(codes, [len(row_clusters)])
    roots = clusters.copy()
    for row in np.flatnonzero(adjacency.any(1)):
        linked_roots = roots[np.append(column_codes[adjacency[row]], row_codes[row])]
        roots[np.isin(roots, linked_roots)] = linked_roots.min()
    return pa.table(
        {"star": clusters[roots != clusters], "other": roots[roots != clusters]}
    )
