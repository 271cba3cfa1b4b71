"""Distributed connected components, implemented with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from cobuy.plans.joins import join_lookup
from cobuy.plans.staging import StagedFrame, stage


def connected_components(edges: DataFrame) -> StagedFrame:
    """Map each non-root ``node`` in the two-column ``edges`` to its component's ``root``.

    A component's root is its smallest node. In each iteration, a node's parent is the minimum of
    itself and its neighbours. The edge to the parent is redirected to the grandparent (pointer
    jumping), and every other edge is redirected to the parents of its endpoints, so path lengths
    halve and the edge count never grows.
    """
    current_edges = _canonicalize_edges(edges)
    while True:
        endpoints = current_edges.frame.selectExpr(
            "explode(array(node, root)) AS node", "root"
        )
        parents = stage(
            endpoints.groupBy("node").agg(
                F.min("root").alias("parent"), count("*").alias("degree")
            ),
            unsettled=expr("count_if(parent < node AND degree > 1)"),
        )
        if not parents.metrics["unsettled"]:
            return current_edges
        joined = join_lookup(current_edges.frame, parents.drop("degree"), "node")
        joined = join_lookup(
            joined, parents.select("node AS root", "parent AS above"), "root"
        )
        previous_edges = current_edges
        current_edges = _canonicalize_edges(
            joined.selectExpr("if(root = parent, node, parent)", "above")
        )
        previous_edges.release()
        parents.release()


def _canonicalize_edges(edges: DataFrame) -> StagedFrame:
    oriented = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    return stage(oriented.filter("node != root").distinct())
