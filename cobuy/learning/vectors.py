"""Low-dimensional item embeddings in which co-purchased items are close together.

Each item's vector is initialized randomly and repeatedly averaged with its neighbours' vectors.
This is a random projection of diffusion on the co-purchase graph (Chen et al., *Fast and Accurate
Network Embeddings via Very Sparse Random Projection*, 2019). Each step is a join and an
aggregation, so the vocabulary never has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log

from cobuy.functions.measures import lift
from cobuy.operators.affinity import (
    PAIR_COUNT_COLUMNS,
    symmetrize_pairs,
    describe_pairs,
)
from cobuy.operators.baskets import normalize_baskets
from cobuy.operators.growth import mine
from cobuy.plans.joins import join_lookup
from cobuy.plans.staging import StagedFrame, materialize, stage


def fit_item_vectors(
    baskets: DataFrame,
    min_count: int,
    dimensions: int,
    *,
    min_shared_baskets: int = 3,
    steps: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return a unit ``vector`` for each ``item`` whose ``support`` is at least ``min_count``."""
    mined = mine(
        normalize_baskets(baskets),
        min(min_count, min_shared_baskets),
        2,
        prune=lambda level: level.filter(f"k > 1 OR support >= {min_count}"),
    )
    vector_cols = [f"axis_{i}" for i in range(dimensions)]
    random_exprs = (
        f"double(xxhash64({seed}, '{c}', itemset)) AS {c}" for c in vector_cols
    )
    initial_vectors = mined.singles.frame.selectExpr(
        "itemset[0] AS item", "support", *random_exprs
    )
    vectors = _normalize_vectors(initial_vectors, vector_cols)
    edge_weights = _compute_edge_weights(describe_pairs(mined), vectors.frame)
    for _ in range(steps):
        partners = vectors.select(
            "item AS partner", "support AS partner_support", *vector_cols
        )
        weighted_sums = (
            join_lookup(edge_weights, partners, "partner", load="partner_support")
            .groupBy("item", "support")
            .agg(*(expr(f"sum(pull * {c}) AS {c}") for c in vector_cols))
        )
        vectors = _normalize_vectors(weighted_sums, vector_cols)
    return vectors.frame.selectExpr(
        "item", "support", f"array({', '.join(vector_cols)}) AS vector"
    )


def _compute_edge_weights(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Weight each (``item``, ``partner``) edge by the pair's support times the log of its lift.

    Best sellers co-occur with everything by chance, so their edges get little weight. Each item
    also has a self-loop weighted by its support plus the sum of its other edge weights, which
    prevents two items from swapping vectors at each step.
    """
    positive_edges = (
        symmetrize_pairs(pairs)
        .withColumn("pull", col("support") * log(lift(*map(col, PAIR_COUNT_COLUMNS))))
        .filter("pull > 0")
        .selectExpr("item", "item_support", "explode(array(partner, item))", "pull")
    )
    return materialize(
        items.selectExpr(
            "item", "support", "item AS partner", "double(support) AS pull"
        )
        .union(positive_edges)
        .groupBy("item", "support", "partner")
        .agg(F.sum("pull").alias("pull"))
    )


def _normalize_vectors(vectors: DataFrame, vector_cols: list[str]) -> StagedFrame:
    sum_of_squares = " + ".join(f"{c} * {c}" for c in vector_cols)
    with_norm = vectors.selectExpr("*", f"sqrt({sum_of_squares}) AS length")
    return stage(
        with_norm.selectExpr(
            "item", "support", *(f"{c} / length AS {c}" for c in vector_cols)
        )
    )
