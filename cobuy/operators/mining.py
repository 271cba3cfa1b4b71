"""Frequent item, pair and itemset mining.

*Support* is the absolute number of baskets that contain an itemset. Thresholds are inclusive and
are applied to final counts only, so no result depends on partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, get

from cobuy.errors import require_at_least
from cobuy.functions.itemsets import to_itemset
from cobuy.operators.baskets import normalize_baskets
from cobuy.operators.growth import Prune, mine
from cobuy.plans.joins import join_lookup
from cobuy.plans.staging import stage

ItemCount = Literal["baskets", "occurrences"]


def count_items(baskets: DataFrame) -> DataFrame:
    """Count ``occurrences`` (including duplicates) and basket ``support`` for each ``item``."""
    return (
        baskets.select("items", to_itemset("items").alias("different"))
        .selectExpr(
            "size(different) AS width", "posexplode(different || items) AS (at, item)"
        )
        .filter("item IS NOT NULL")
        .groupBy("item")
        .agg(
            expr("count_if(at >= width) AS occurrences"),
            expr("count_if(at < width) AS support"),
        )
    )


def compute_item_supports(
    baskets: DataFrame, count: ItemCount = "baskets"
) -> DataFrame:
    """Return the ``support`` of each ``item``, counting either baskets or total occurrences."""
    if count not in ("baskets", "occurrences"):
        raise ValueError(f"count must be 'baskets' or 'occurrences', not {count!r}")
    items_col = to_itemset("items") if count == "baskets" else col("items")
    return (
        baskets.select(explode(items_col).alias("item"))
        .filter("item IS NOT NULL")
        .groupBy("item")
        .agg(F.count("*").alias("support"))
    )


def frequent_items(
    baskets: DataFrame, min_count: int, count: ItemCount = "baskets"
) -> DataFrame:
    """Return the single items with support of at least ``min_count`` as ``k, itemset, support``."""
    require_at_least(1, min_count=min_count)
    frequent = compute_item_supports(baskets, count).filter(col("support") >= min_count)
    return frequent.selectExpr("1 AS k", "array(item) AS itemset", "support")


def frequent_pairs(
    baskets: DataFrame,
    min_count: int,
    items: DataFrame | None = None,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the pairs with support of at least ``min_count``.

    If given, ``items`` is a DataFrame of 1-itemsets that restricts which items can form a pair.
    """
    require_at_least(1, min_count=min_count)
    prune = None if items is None else _make_item_filter(items)
    return mine(
        normalize_baskets(baskets), min_count, 2, by=by, prune=prune
    ).itemsets.filter("k = 2")


def frequent_itemsets(
    baskets: DataFrame,
    min_count: int,
    max_size: int | None = None,
    count: ItemCount = "baskets",
) -> DataFrame:
    """Return all itemsets with support of at least ``min_count`` as ``k, itemset, support``.

    Without ``max_size``, mining continues until a level is empty. ``count="occurrences"`` counts
    every occurrence of a single item; larger itemsets always count baskets.
    """
    require_at_least(1, min_count=min_count, max_size=max_size)
    singletons = frequent_items(baskets, min_count, count)
    if max_size == 1:
        return singletons
    itemsets = mine(normalize_baskets(baskets), min_count, max_size).itemsets
    return (
        itemsets
        if count == "baskets"
        else singletons.unionByName(itemsets.filter("k > 1"))
    )


def _make_item_filter(items: DataFrame) -> Prune:
    allowed_items = stage(items.selectExpr("itemset[0] AS _lead").distinct())

    def prune(level: DataFrame) -> DataFrame:
        with_first_item = level.withColumn("_lead", get("itemset", 0))
        return join_lookup(with_first_item, allowed_items, "_lead", "left_semi").drop(
            "_lead"
        )

    return prune
