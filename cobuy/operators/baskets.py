"""Building, expanding, trimming and profiling baskets.

A basket is a row with an array column ``items``. Rows that share an id remain separate baskets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    sort_array,
)

from cobuy.errors import require_at_least
from cobuy.functions.itemsets import to_itemset
from cobuy.plans.expansion import explode_pairs, explode_subsets, total_pair_count
from cobuy.plans.joins import join_lookup
from cobuy.plans.staging import stage, stage_with_ids

# Typed feed schemas: purchases have one row per unit bought, checkouts one row per basket.
PURCHASES_SCHEMA = (
    "purchase_date DATE, customer_id STRING, article_id BIGINT, price DECIMAL(9,2), channel INT,"
    " received_at TIMESTAMP_NTZ"
)
CHECKOUTS_SCHEMA = "basket_id STRING, items ARRAY<BIGINT>"

# Default basket grouping keys: a visit is one customer's purchases on one day.
VISIT_KEYS = ("purchase_date", "customer_id")


def filter_complete_purchases(purchases: DataFrame) -> DataFrame:
    """Drop purchases with a null date, customer id or article id."""
    return purchases.filter(
        "purchase_date IS NOT NULL AND customer_id IS NOT NULL AND article_id IS NOT NULL"
    )


def build_baskets(
    purchases: DataFrame,
    keys: Sequence[str] = VISIT_KEYS,
    item: str = "article_id",
    *,
    dedupe: bool = False,
    **aggregations: Column,
) -> DataFrame:
    """Group purchases by ``keys`` into baskets with sorted ``items`` and any ``aggregations``.

    Rows with a null key or item are ignored. Duplicate items are kept as separate units unless
    ``dedupe`` is set.
    """
    valid_purchases = purchases.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in (*keys, item))
    )
    collect_fn = collect_set if dedupe else collect_list
    return valid_purchases.groupBy(*keys).agg(
        sort_array(collect_fn(item)).alias("items"),
        *(expr.alias(name) for name, expr in aggregations.items()),
    )


def normalize_baskets(baskets: DataFrame) -> DataFrame:
    """Sort and deduplicate each basket's items and drop nulls. A null array becomes empty."""
    return baskets.withColumn("items", to_itemset("items"))


def count_distinct_baskets(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each distinct set of ``items`` per ``by`` group, with its count in ``copies``."""
    return (
        normalize_baskets(baskets).groupBy(*by, "items").agg(count("*").alias("copies"))
    )


def basket_subsets(baskets: DataFrame, size: int) -> DataFrame:
    """Explode each basket into one row per ``itemset`` of ``size`` distinct items."""
    require_at_least(1, size=size)
    return explode_subsets(normalize_baskets(baskets), "items", size, "itemset")


def count_all_pairs(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the ``support`` of every co-occurring pair ``first < second`` per ``by`` group.

    If a minimum support applies, use ``frequent_pairs`` instead, which is much cheaper.
    """
    distinct_baskets = stage(
        count_distinct_baskets(baskets, by), pairs=total_pair_count("items")
    )
    pairs = explode_pairs(
        distinct_baskets.frame,
        "items",
        "first",
        "second",
        distinct_baskets.metrics["pairs"],
    )
    return pairs.groupBy(*by, "first", "second").agg(F.sum("copies").alias("support"))


def trim_baskets(baskets: DataFrame, min_count: int, min_size: int = 2) -> DataFrame:
    """Remove items with support below ``min_count`` to speed up repeated mining.

    Baskets left with fewer than ``min_size`` items are dropped. ``removed`` is the number of items
    removed from each basket.
    """
    require_at_least(1, min_count=min_count, min_size=min_size)
    other_cols = [name for name in baskets.columns if name != "items"]
    baskets_with_ids = stage_with_ids(normalize_baskets(baskets), "_basket").frame
    basket_items = baskets_with_ids.select(
        "_basket",
        *other_cols,
        F.size("items").alias("_width"),
        explode("items").alias("_item"),
    )
    frequent_items = stage(
        basket_items.groupBy("_item")
        .agg(count("*").alias("_support"))
        .filter(col("_support") >= min_count)
    )
    eligible_items = basket_items.filter(col("_width") >= min_size)
    return (
        join_lookup(
            eligible_items, frequent_items, "_item", "left_semi", load="_support"
        )
        .groupBy("_basket", "_width", *other_cols)
        .agg(sort_array(collect_list("_item")).alias("items"))
        .filter(F.size("items") >= min_size)
        .select(
            *other_cols, "items", (col("_width") - F.size("items")).alias("removed")
        )
    )


def basket_size_distribution(baskets: DataFrame) -> DataFrame:
    """Count baskets, units, pairs and triples by basket size (number of distinct items).

    ``baskets`` must have a ``units`` column. The cumulative share uses an unpartitioned window
    over the histogram, which has at most ``sqrt(2 * number of purchases)`` rows.
    """
    histogram = baskets.groupBy(F.size(to_itemset("items")).alias("size")).agg(
        count("*").alias("baskets"), F.sum("units").alias("units")
    )
    cumulative_window = Window.orderBy("size")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "pairs": F.expr("baskets * size * (size - 1) DIV 2"),
            "triples": F.expr("baskets * size * (size - 1) * (size - 2) DIV 6"),
            "cumulative_share": F.sum("baskets").over(cumulative_window)
            / F.sum("baskets").over(total_window),
        }
    )
