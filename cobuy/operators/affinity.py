"""Pair statistics for finding positively and negatively associated items."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from cobuy.errors import require_at_least
from cobuy.functions.measures import exact_product, g_statistic, lift
from cobuy.operators.baskets import normalize_baskets
from cobuy.operators.growth import MiningResult, mine
from cobuy.operators.matching import count_support
from cobuy.operators.mining import compute_item_supports
from cobuy.plans.joins import join_lookup
from cobuy.plans.staging import materialize, stage

PAIR_COUNT_COLUMNS = ("support", "item_support", "partner_support", "baskets")


def pair_statistics(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return support counts for each frequent pair, with ``item < partner``.

    The counts are ``support``, ``item_support``, ``partner_support`` and total ``baskets``.
    """
    return describe_pairs(mine(normalize_baskets(baskets), min_count, 2))


def describe_pairs(result: MiningResult) -> DataFrame:
    """Compute :func:`pair_statistics` from an existing mining result."""
    pairs = result.itemsets.filter("k = 2").selectExpr(
        "get(itemset, 0) AS item",
        "get(itemset, 1) AS partner",
        "support",
        f"{result.total}L AS baskets",
    )
    for side in ("item", "partner"):
        item_supports = result.singles.select(
            f"itemset[0] AS {side}", f"support AS {side}_support"
        )
        pairs = join_lookup(pairs, item_supports, side, load=f"{side}_support")
    return pairs.select("item", "partner", *PAIR_COUNT_COLUMNS)


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each :func:`pair_statistics` row in both directions."""
    return pairs.selectExpr(
        "stack(2, item, partner, support, item_support, partner_support,"
        " partner, item, support, partner_support, item_support)",
        "baskets",
    ).toDF("item", "partner", *PAIR_COUNT_COLUMNS)


def filter_pairs_by_lift(pairs: DataFrame, min_lift: int) -> DataFrame:
    """Return the pairs with a lift of at least ``min_lift``."""
    support, item_support, partner_support, num_baskets = map(col, PAIR_COUNT_COLUMNS)
    return pairs.filter(
        exact_product(support, num_baskets)
        >= exact_product(item_support * min_lift, partner_support)
    )


def filter_significant_pairs(pairs: DataFrame, min_g: float) -> DataFrame:
    """Return the pairs with ``lift`` above 1 and a G-test statistic of at least ``min_g``."""
    support, item_support, partner_support, num_baskets = counts = [
        col(name) for name in PAIR_COUNT_COLUMNS
    ]
    return (
        pairs.filter(
            exact_product(support, num_baskets)
            > exact_product(item_support, partner_support)
        )
        .select(
            array("item", "partner").alias("itemset"),
            "support",
            lift(*counts).alias("lift"),
            g_statistic(*counts).alias("g_statistic"),
        )
        .filter(col("g_statistic") >= min_g)
    )


def find_negatively_associated_pairs(
    baskets: DataFrame, min_expected: int, rarity_factor: int = 2
) -> DataFrame:
    """Return pairs with ``expected >= min_expected`` and ``support <= expected / rarity_factor``.

    To include pairs that never co-occur, candidates are generated from the item supports and then
    counted against the baskets.
    """
    require_at_least(1, min_expected=min_expected)
    staged = stage(baskets.select("items"))
    num_baskets = max(staged.rows, 1)
    pairs = materialize(
        _pairs_with_min_support_product(
            compute_item_supports(staged.frame), min_expected * num_baskets
        )
    )
    return (
        pairs.join(count_support(staged.frame, pairs), "itemset", "left")
        .fillna({"support": 0})
        .filter(
            exact_product(col("support") * rarity_factor, num_baskets) <= col("product")
        )
        .select(
            "itemset",
            "support",
            (col("product").cast("double") / num_baskets).alias("expected"),
        )
    )


def _pairs_with_min_support_product(supports: DataFrame, min_product: int) -> DataFrame:
    """Return the item pairs whose support product is at least ``min_product``.

    The more frequent item of each pair must have a support of at least ``sqrt(min_product)``.
    These items are bucketed by log2 of their support. Each item joins only the buckets that can
    contain a match, which keeps the join output close to the size of the result.
    """
    items = materialize(supports)
    high_support_items = stage(
        items.filter(col("support") >= math.isqrt(min_product)).selectExpr(
            "item AS leader",
            "support AS leader_support",
            "length(bin(support)) AS band",
        ),
        top_band=expr("ifnull(max(band), 0)"),
    )
    max_bucket = high_support_items.metrics["top_band"]
    min_partner_support = f"greatest(support, {min_product} DIV support)"
    probes = (
        items.selectExpr("*", f"length(bin({min_partner_support})) AS lowest")
        .filter(col("lowest") <= max_bucket)
        .selectExpr(
            "item", "support", f"explode(sequence(lowest, {max_bucket})) AS band"
        )
    )
    return (
        join_lookup(probes, high_support_items, "band")
        .filter(
            "support < leader_support OR (support = leader_support AND item < leader)"
        )
        .select(
            expr("sort_array(array(item, leader)) AS itemset"),
            exact_product(col("support"), col("leader_support")).alias("product"),
        )
        .filter(f"product >= {min_product}")
    )
