"""Itemset mining by measures beyond support: cohesion, quantity and revenue."""

from __future__ import annotations

from decimal import Decimal
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    sort_array,
    struct,
)

from cobuy.errors import require_at_least
from cobuy.functions.itemsets import sort_non_null_items
from cobuy.operators.baskets import (
    VISIT_KEYS,
    normalize_baskets,
    filter_complete_purchases,
)
from cobuy.operators.catalogue import MONEY_TYPE, with_item_attributes
from cobuy.operators.growth import mine
from cobuy.operators.mining import compute_item_supports
from cobuy.plans.expansion import explode_pairs, total_pair_count
from cobuy.plans.joins import join_lookup, union_all
from cobuy.plans.limits import WIDE_BASKET_ITEMS
from cobuy.plans.staging import stage, stage_with_ids


def mine_cohesive_itemsets(
    baskets: DataFrame,
    min_count: int,
    min_all_confidence: float,
    max_size: int | None = None,
) -> DataFrame:
    """Mine itemsets of two or more items that usually sell together, even at low sales volumes.

    ``all_confidence`` is the itemset's support divided by that of its most frequent item. It never
    increases as an itemset grows, so it prunes the search and makes a very low ``min_count`` feasible.
    """
    item_supports = stage(
        compute_item_supports(baskets).filter(col("support") >= min_count)
    )

    def filter_cohesive(level: DataFrame) -> DataFrame:
        return (
            with_item_attributes(level, item_supports, "item")
            .selectExpr(
                *level.columns, "support / array_max(members.support) AS all_confidence"
            )
            .filter(col("all_confidence") >= min_all_confidence)
        )

    return mine(
        normalize_baskets(baskets), min_count, max_size, prune=filter_cohesive
    ).itemsets.filter("k > 1")


def mine_multi_buy_patterns(
    baskets: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Mine frequent patterns that require multiple units of some item, with their ``quantities``.

    Each (item, quantity) pair is mined as a separate item. For example, a basket contains (item, 3)
    if and only if it has at least three units of that item.
    """
    distinct_baskets = baskets.groupBy(sort_non_null_items("items").alias("items")).agg(
        count("*").alias("copies")
    )
    quantity_baskets = (
        stage_with_ids(distinct_baskets, "basket")
        .frame.withColumn("item", explode("items"))
        .groupBy("basket", "copies", "item")
        .agg(count("*").alias("units"))
        .selectExpr("*", "explode(sequence(1, units)) AS quantity")
        .groupBy("basket", "copies")
        .agg(expr("sort_array(collect_list(struct(item, quantity))) AS items"))
    )
    patterns = mine(
        quantity_baskets,
        min_count,
        max_size,
        weight="copies",
        prune=lambda level: level.filter("size(array_distinct(itemset.item)) = k"),
    ).itemsets
    return patterns.filter("array_max(itemset.quantity) > 1").selectExpr(
        "k", "itemset.item AS itemset", "itemset.quantity AS quantities", "support"
    )


def mine_revenue_itemsets(
    purchases: DataFrame, min_revenue: Decimal, max_size: int
) -> DataFrame:
    """Mine itemsets whose items earn at least ``min_revenue`` across baskets containing them all.

    Null and negative prices count as 0. Revenue can increase as an itemset grows, so an itemset is
    extended while an upper bound meets the threshold. Per basket, the bound is the itemset's revenue
    plus the largest amounts that could still be added. At ``max_size`` it equals the revenue.

    The tables read at every level store baskets as numeric IDs and amounts as integer cents.
    """
    require_at_least(1, max_size=max_size)
    line_items = (
        filter_complete_purchases(purchases)
        .groupBy(struct(*VISIT_KEYS).alias("basket"), col("article_id").alias("item"))
        .agg(
            expr(
                f"bigint(CAST(sum(greatest(price, 0)) AS {MONEY_TYPE}) * 100) AS amount"
            )
        )
        .selectExpr("basket", "0 AS spent", "struct(item, amount) AS last")
    )
    tails = stage_with_ids(
        _build_tails_with_revenue_bounds(line_items, [], max_size), "basket"
    )
    occurrences = tails.frame.withColumn("last", explode("tail"))
    levels = []
    for size in range(1, max_size + 1):
        *prefix, last_item_col = item_cols = [
            f"item_{position}" for position in range(size)
        ]
        occurrences = occurrences.withColumn(last_item_col, col("last.item"))
        revenue_cents = col("spent") + col("last.amount")
        upper_bound = least(revenue_cents + col("best")[max_size - size], "ceiling")
        level = stage(
            occurrences.groupBy(*item_cols)
            .agg(
                count("*").alias("support"),
                (F.sum(revenue_cents) * Decimal("0.01"))
                .cast(MONEY_TYPE)
                .alias("revenue"),
                F.sum(upper_bound).alias("bound"),
            )
            .filter(col("bound") >= min_revenue * 100)
        )
        itemset_sql = f"array({', '.join(item_cols)}) AS itemset"
        levels.append(
            level.frame.selectExpr(f"{size} AS k", itemset_sql, "support", "revenue")
        )
        if size == max_size or not level.rows:
            break
        # An itemset uses one or two items from its tail and can be extended only if another remains.
        extendable = occurrences.filter(col("width") > min(size, 2))
        candidates = join_lookup(
            extendable.select("basket", "spent", "last", *item_cols),
            level,
            item_cols,
            load="support",
        )
        previous_tails = tails
        tails = stage(
            _build_tails_with_revenue_bounds(
                candidates, prefix, max_size - len(prefix)
            ).filter("width > 1"),
            expected_pairs=total_pair_count("tail"),
            wide_pairs=total_pair_count(
                "tail", WIDE_BASKET_ITEMS.get(purchases.sparkSession)
            ),
        )
        previous_tails.release()
        pairs = explode_pairs(tails.frame, "tail", "first", "last", **tails.metrics)
        prefix_revenue = col("spent") + col("first.amount")
        occurrences = pairs.withColumns(
            {last_item_col: col("first.item"), "spent": prefix_revenue}
        )
    tails.release()
    return union_all(levels).filter(col("revenue") >= min_revenue)


def _build_tails_with_revenue_bounds(
    held: DataFrame, prefix: list[str], max_extra_items: int
) -> DataFrame:
    """Collect candidate extension items and their amounts into a ``tail`` per basket and prefix.

    ``best[n]`` is the sum of the ``n`` largest amounts in the tail. ``ceiling`` is the maximum
    revenue of the prefix extended by ``max_extra_items`` items.
    """
    running_totals = accumulate(
        [lit(0), *(expr(f"ifnull(get(top, {i}), 0)") for i in range(max_extra_items))]
    )
    return (
        held.groupBy("basket", "spent", *prefix)
        .agg(sort_array(collect_list("last")).alias("tail"), count("*").alias("width"))
        .withColumn("top", sort_array("tail.amount", asc=False))
        .withColumn("best", array(*running_totals))
        .withColumn("ceiling", col("spent") + col("best")[max_extra_items])
        .drop("top")
    )
