"""Connected components and PageRank on the co-purchase graph.

``links`` has one row per undirected edge: ``item``, ``partner`` and the edge weight ``support``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, ceil, count, count_if, expr, lit

from cobuy.plans.joins import join_lookup
from cobuy.plans.limits import EXPANSION_ROWS
from cobuy.plans.staging import StagedFrame, materialize, stage

# PageRank iterations chained in one plan before the scores are staged and checked for convergence.
_UPDATES_PER_STAGE = 7


def to_directed_edges(links: DataFrame) -> DataFrame:
    """Return each link as two directed edges with columns ``item, partner, weight``."""
    return links.selectExpr(
        "stack(2, item, partner, partner, item) AS (item, partner)", "support AS weight"
    )


def connected_families(links: DataFrame) -> DataFrame:
    """Return each linked ``item`` with its ``family_id``, ``family_size`` and degree (``links``).

    A family is a connected component, identified by its smallest item. Edges are redirected to that
    item by alternating large-star and small-star steps (Kiveris et al., 2014). The edge count never
    increases, and the number of steps grows only logarithmically with path length.
    """
    edges = stage(
        links.selectExpr(
            "greatest(item, partner) AS high", "least(item, partner) AS low"
        )
    )
    stars = _run_star_contraction_step(edges)
    while stars.metrics["moved"]:
        stars, previous_stars = _run_star_contraction_step(stars), stars
        previous_stars.release()
    degrees = (
        edges.frame.selectExpr("explode(array(high, low)) AS high")
        .groupBy("high")
        .count()
    )
    members = degrees.join(stars.frame, "high", "left").selectExpr(
        "high AS item", "ifnull(low, high) AS family_id", "count AS links"
    )
    component_sizes = stage(
        stars.frame.groupBy(expr("low AS family_id")).agg(
            expr("count(*) + 1 AS family_size")
        )
    )
    return join_lookup(
        members, component_sizes, "family_id", load="family_size"
    ).select("item", "family_id", "family_size", "links")


def _run_star_contraction_step(edges: StagedFrame) -> StagedFrame:
    """Run a large-star and then a small-star step, redirecting edges to the minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges.frame).select("high AS low", "lowest")
    large_star = join_lookup(edges.frame, min_neighbours, "low", "left").selectExpr(
        "high", "ifnull(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )
    small_star = join_lookup(
        large_star, _find_min_neighbours(large_star), "high", load="links"
    ).selectExpr(
        "if(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low != lowest AS moved",
    )
    return stage(
        small_star.groupBy("high", "low").agg(bool_or("moved").alias("moved")),
        moved=count_if("moved"),
    )


def _find_min_neighbours(edges: DataFrame) -> StagedFrame:
    min_neighbour = F.min("low").alias("lowest")
    edge_count = count("*").alias("links")
    return stage(edges.groupBy("high").agg(min_neighbour, edge_count))


def page_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return each linked ``item`` with its ``strength`` and weighted PageRank ``score``.

    Iteration stops once no score changes by more than the relative ``tolerance``. An undirected
    graph has a real spectrum, so updates can be accelerated with a fixed momentum (second-order
    Richardson iteration). At the default damping, this takes under a third as many updates as
    standard power iteration.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    edges = materialize(to_directed_edges(links))
    num_shards = ceil(count("*") / EXPANSION_ROWS.get(links.sparkSession)).alias(
        "shards"
    )
    vertices = stage(
        edges.groupBy("item").agg(F.sum("weight").alias("strength"), num_shards)
    )
    # Shard the edges of high-degree vertices. A self-loop carries each vertex's state forward.
    transitions = stage(
        join_lookup(edges, vertices, "item", load="strength")
        .selectExpr(
            "item", "pmod(xxhash64(partner), shards)", "partner", "weight / strength"
        )
        .union(vertices.frame.selectExpr("item", "0", "item", "NULL"))
        .toDF("item", "shard", "partner", "share")
    )
    uniform = 1 / max(vertices.rows, 1)
    momentum = 2 / (1 + math.sqrt(1 - damping**2))
    vertex_state = {
        name: expr(f"max(if(share IS NULL, {name}, NULL))")
        for name in ("strength", "shards", "score", "previous")
    }
    power_update = (1 - damping) * uniform + damping * expr("sum(score * share)")
    update_exprs = [
        vertex_state["strength"].alias("strength"),
        vertex_state["shards"].alias("shards"),
        (momentum * power_update + (1 - momentum) * vertex_state["previous"]).alias(
            "score"
        ),
        vertex_state["score"].alias("previous"),
    ]
    scores = vertices.frame.withColumns(
        {"score": lit(uniform), "previous": lit(uniform)}
    )
    while True:
        for _ in range(_UPDATES_PER_STAGE):
            sharded = scores.selectExpr(
                "*", "explode(sequence(0, shards - 1)) AS shard"
            )
            contributions = join_lookup(sharded, transitions, ["item", "shard"])
            scores = contributions.groupBy(expr("partner AS item")).agg(*update_exprs)
        staged = stage(scores, change=expr("max(abs(try_divide(previous, score) - 1))"))
        scores = staged.frame
        if not staged.rows or staged.metrics["change"] <= tolerance:
            return scores.select("item", "strength", "score")
