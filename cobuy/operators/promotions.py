"""Measure the effect of promotions on co-purchases.

The calendar is split into 64-day *periods*. The promoted ``days`` of an article or itemset are
stored as an array with one 64-bit mask per period that has sales, which avoids a row per day.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    from_json,
    get,
    getbit,
    lit,
)

from cobuy.functions.itemsets import collect_in_order
from cobuy.operators.growth import mine
from cobuy.operators.matching import ItemsetIndex
from cobuy.plans.joins import join_lookup
from cobuy.plans.staging import StagedFrame, stage

_PERIOD_START = "day - pmod(day, 64)"


def promotion_lift(
    baskets: DataFrame, promotions: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Return the frequent itemsets whose relative support is higher on promoted days.

    An itemset is promoted on days when a promotion covers any of its articles. ``lift`` is its
    relative support on promoted days divided by that on regular days, or null if it never sold on
    regular days. Itemsets promoted on all days or on none cannot be compared and are excluded.
    """
    dated = stage(
        baskets.selectExpr("unix_date(purchase_date) AS day", "items"),
        starts=collect_set(expr(_PERIOD_START)),
    )
    period_starts = from_json(
        lit(json.dumps(sorted(dated.metrics["starts"]))), "array<bigint>"
    )
    period_index = array_position(period_starts, expr(_PERIOD_START)).cast("int") - 1
    daily_counts = dated.frame.groupBy("day").agg(count("*").alias("baskets"))
    itemsets = mine(dated.frame, min_count, max_size).itemsets.filter("k > 1")
    promoted = _find_promoted_itemsets(
        itemsets,
        _build_promotion_day_masks(promotions, period_starts),
        stage(daily_counts.withColumn("period", period_index)),
    )
    comparable = stage(promoted.filter(col("promoted_baskets") < dated.rows))
    # Cross-multiply the two relative supports so that the comparison is exact.
    promoted_scaled = (
        f"CAST(promoted_support AS DECIMAL(19)) * ({dated.rows} - promoted_baskets)"
    )
    regular_scaled = "CAST(regular_support AS DECIMAL(19)) * promoted_baskets"
    return (
        ItemsetIndex(comparable.frame)
        .match_with(dated.frame, comparable)
        .withColumn("is_promoted", _mask_contains_day(get("days", period_index)))
        .groupBy("itemset", "promoted_baskets")
        .agg(
            expr("sum(if(is_promoted, copies, 0)) AS promoted_support"),
            expr("sum(if(is_promoted, 0, copies)) AS regular_support"),
        )
        .filter(f"{promoted_scaled} > {regular_scaled}")
        .selectExpr(
            "size(itemset) AS k",
            "itemset",
            "promoted_support",
            "regular_support",
            f"try_divide(double({promoted_scaled}), double({regular_scaled})) AS lift",
        )
    )


def _build_promotion_day_masks(
    promotions: DataFrame, period_starts: Column
) -> StagedFrame:
    """Build each article's promoted ``days``, with one bitmask per entry in ``period_starts``.

    A null ``last_day`` means the promotion is open-ended. Promotions with any other null value or
    an inverted date range are ignored.
    """
    mask = "shiftleft(-1L, int(low)) & shiftrightunsigned(-1L, int(63 - high))"
    return stage(
        promotions.filter(
            "discount > 0 AND article_id IS NOT NULL AND first_day IS NOT NULL"
        )
        .withColumn("start", explode(period_starts))
        .withColumn("low", expr("greatest(unix_date(first_day) - start, 0)"))
        .withColumn("high", expr("least(ifnull(unix_date(last_day) - start, 63), 63)"))
        .groupBy("article_id", "start")
        .agg(expr(f"bit_or(if(low <= high, {mask}, 0L)) AS mask"))
        .groupBy("article_id")
        .agg(collect_in_order("mask", "start").alias("days"))
    )


def _find_promoted_itemsets(
    itemsets: DataFrame, day_masks: StagedFrame, daily_counts: StagedFrame
) -> DataFrame:
    """Return each promoted itemset's ``days`` and their basket count, ``promoted_baskets``."""
    members = itemsets.select("itemset", explode("itemset").alias("article_id"))
    merged_masks = (
        "reduce(each, each[0], (one, other) -> zip_with(one, other, (a, b) -> a | b))"
    )
    period_masks = (
        join_lookup(members, day_masks, "article_id")
        .groupBy("itemset")
        .agg(collect_list("days").alias("each"))
        .selectExpr("itemset", f"{merged_masks} AS days")
        .selectExpr("*", "posexplode(days) AS (period, mask)")
    )
    return (
        join_lookup(period_masks.filter("mask != 0"), daily_counts, "period")
        .filter(_mask_contains_day(col("mask")))
        .groupBy("itemset", "days")
        .agg(F.sum("baskets").alias("promoted_baskets"))
    )


def _mask_contains_day(mask: Column) -> Column:
    return getbit(mask, expr("pmod(day, 64)")) == 1
