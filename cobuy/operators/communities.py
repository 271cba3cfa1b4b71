"""Community detection on the co-purchase graph using a parallel Louvain algorithm.

Items move to the neighbouring community with the highest modularity gain (Blondel et al., 2008).
On convergence, each community is contracted to one node and the process repeats on that graph.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from cobuy.operators.network import to_directed_edges
from cobuy.plans.joins import join_lookup
from cobuy.plans.staging import StagedFrame, materialize, stage


def find_communities(links: DataFrame, min_gain: float = 1e-3) -> DataFrame:
    """Assign each linked ``item`` a ``community_id``, the smallest item in its community.

    Also returns ``community_size`` and ``inner_share``, the fraction of the item's edge weight
    within its community. Iteration stops when the modularity gain falls below ``min_gain``.
    """
    original_edges = stage(
        to_directed_edges(links), volume=expr("double(ifnull(sum(weight), 1))")
    )
    edges, level_mappings = original_edges.frame, []
    while True:
        labels, improved = _optimize_modularity(
            edges, original_edges.metrics["volume"], min_gain
        )
        level_mappings.append(labels.select("item AS community", "community AS merged"))
        if not improved:
            break
        edges = materialize(
            _join_endpoint_labels(edges, labels)
            .groupBy(expr("community AS item"), expr("target AS partner"))
            .agg(F.sum("weight").alias("weight"))
        )
    assignments = level_mappings[0].frame.selectExpr(
        "community AS item", "merged AS community"
    )
    for mapping in level_mappings[1:-1]:
        assignments = join_lookup(assignments, mapping, "community").selectExpr(
            "item", "merged AS community"
        )
    return _summarize_communities(original_edges.frame, stage(assignments))


def _optimize_modularity(
    edges: DataFrame, total_weight: float, min_gain: float
) -> tuple[StagedFrame, bool]:
    """Run local moves to convergence; return the best labels and whether modularity improved.

    All nodes move simultaneously. To keep neighbours from swapping communities, iterations
    alternate between allowing moves to smaller labels and to larger labels.
    """
    labels = initial_labels = stage(
        edges.groupBy("item").agg(
            F.sum("weight").alias("strength"), expr("item AS community")
        )
    )
    best_labels = initial_labels
    best_modularity = -1.0
    stall_count = 0
    for iteration in count():
        next_labels = _run_local_move_step(
            edges, labels, total_weight, downwards=iteration % 2 == 0
        )
        modularity = next_labels.metrics["modularity_before"]
        stall_count = 0 if modularity >= best_modularity + min_gain else stall_count + 1
        if not stall_count:
            best_labels, best_modularity = labels, modularity
        if stall_count == 2 or not next_labels.metrics["restless"]:
            return best_labels, best_labels is not initial_labels
        labels = next_labels


def _run_local_move_step(
    edges: DataFrame, labels: StagedFrame, total_weight: float, downwards: bool
) -> StagedFrame:
    node_labels = labels.select("item", "strength", "community")
    neighbour_labels = labels.select(
        "item AS partner", "community AS target", "strength"
    )
    volumes = stage(
        labels.frame.groupBy(expr("community AS target")).agg(
            F.sum("strength").alias("volume")
        )
    )
    community_weights = (
        join_lookup(edges, neighbour_labels, "partner", load="strength")
        .selectExpr("item", "target", "weight", "if(item = partner, weight, 0) AS loop")
        .union(node_labels.frame.selectExpr("item", "community", "0", "0"))
        .groupBy("item", "target")
        .agg(F.sum("weight").alias("weight"), F.sum("loop").alias("loop"))
    )
    candidate_moves = join_lookup(
        join_lookup(community_weights, node_labels, "item", load="strength"),
        volumes,
        "target",
        load="volume",
    ).selectExpr(
        "*",
        "target = community AS stays",
        f"weight - loop - strength / {total_weight}D * (volume - if(stays, strength, 0)) AS gain",
        f"target {'<=' if downwards else '>='} community AS allowed",
    )
    best_move = expr("min(struct(-gain, NOT stays, target)) FILTER (WHERE allowed)")
    return stage(
        candidate_moves.groupBy("item", "strength").agg(
            best_move["target"].alias("community"),
            expr("max(gain) > max(gain) FILTER (WHERE stays) AS restless"),
            expr(
                f"max(weight - strength / {total_weight}D * volume) FILTER (WHERE stays) AS surplus"
            ),
        ),
        modularity_before=expr(f"ifnull(sum(surplus) / {total_weight}D, 0)"),
        restless=count_if("restless"),
    )


def _join_endpoint_labels(edges: DataFrame, labels: StagedFrame) -> DataFrame:
    with_source_labels = join_lookup(edges, labels.select("item", "community"), "item")
    return join_lookup(
        with_source_labels,
        labels.select("item AS partner", "community AS target"),
        "partner",
    )


def _summarize_communities(edges: DataFrame, assignments: StagedFrame) -> DataFrame:
    communities = stage(
        assignments.frame.groupBy("community").agg(
            F.min("item").alias("community_id"), F.count("*").alias("community_size")
        )
    )
    inner_shares = (
        _join_endpoint_labels(edges, assignments)
        .groupBy("item", "community")
        .agg(
            expr("sum(if(target = community, weight, 0)) / sum(weight) AS inner_share")
        )
    )
    return join_lookup(
        inner_shares, communities, "community", load="community_size"
    ).select("item", "community_id", "community_size", "inner_share")
