"""Compare frequent itemsets across basket segments such as age groups, channels, months or weeks.

All segments are mined in one run, using a counter column per segment when there are few and adding
the segment to every grouping key otherwise. A segment is never collected into a single task, so
segment sizes can be arbitrarily skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    date_sub,
    expr,
    row_number,
    trunc,
    try_divide,
    when,
)

from cobuy.functions.measures import exact_product
from cobuy.operators.baskets import normalize_baskets
from cobuy.operators.growth import mine
from cobuy.operators.matching import ItemsetIndex
from cobuy.operators.mining import frequent_pairs
from cobuy.plans.joins import join_lookup
from cobuy.plans.staging import StagedFrame, materialize, stage

# Each extra segment widens every aggregated row and adds itemsets that are only frequent overall.
_MAX_COUNTED_SEGMENTS = 3


def age_band(age: Column) -> Column:
    """Round an age down to its decade, or return -1 if it is null or negative."""
    return when(age >= 0, age - age % 10).otherwise(-1)


def compute_segment_affinity(
    baskets: DataFrame, segment_col: str, min_count: int, max_size: int
) -> DataFrame:
    """Return each segment's frequent itemsets with their ``affinity``.

    ``affinity`` is the relative support in the segment divided by the overall relative support.
    """
    itemsets, basket_count = _mine_with_overall_support(
        baskets, segment_col, min_count, max_size
    )
    return itemsets.selectExpr(
        segment_col,
        "k",
        "itemset",
        "support",
        f"(support / baskets) / (overall_support / {basket_count}) AS affinity",
    )


def mine_contrast_itemsets(
    baskets: DataFrame, segment_col: str, min_count: int, max_size: int, min_ratio: int
) -> DataFrame:
    """Return the frequent itemsets that are overrepresented in each segment.

    Relative support in the segment must be at least ``min_ratio`` times that in all other baskets.
    ``ratio`` is null for an itemset that never occurs outside the segment.
    """
    itemsets, basket_count = _mine_with_overall_support(
        baskets, segment_col, min_count, max_size
    )
    segment_scaled = exact_product(col("support"), basket_count - col("baskets"))
    other_scaled = exact_product(col("other_support"), col("baskets"))
    ratio = try_divide(segment_scaled.cast("double"), other_scaled.cast("double"))
    return (
        itemsets.withColumn("other_support", expr("overall_support - support"))
        .filter(segment_scaled >= other_scaled * min_ratio)
        .select(
            segment_col,
            "k",
            "itemset",
            "support",
            "other_support",
            ratio.alias("ratio"),
        )
    )


def compute_monthly_trends(
    baskets: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Return the itemsets that ``entered``, ``stayed`` in or ``left`` the frequent set each month.

    Months without baskets are omitted. ``support`` and ``previous_support`` are exact, even below
    the threshold.
    """
    by_month = baskets.withColumn("month_start", trunc("purchase_date", "month"))
    supports, months = _count_segment_supports(
        by_month, "month_start", min_count, max_size
    )
    is_frequent = col("support") >= min_count
    was_frequent = col("previous_support") >= min_count
    stack_expr = (
        "stack(2, month_start, support, 0L, add_months(month_start, 1), 0L, support)"
    )
    trends = (
        supports.selectExpr("k", "itemset", stack_expr)
        .toDF("k", "itemset", "month_start", "support", "previous_support")
        .groupBy("month_start", "k", "itemset")
        .agg(
            F.sum("support").alias("support"),
            F.sum("previous_support").alias("previous_support"),
        )
        .filter(is_frequent | was_frequent)
        .withColumn(
            "trend",
            when(~was_frequent, "entered")
            .when(~is_frequent, "left")
            .otherwise("stayed"),
        )
    )
    return join_lookup(trends, months, "month_start", "left_semi")


def find_selling_seasons(
    baskets: DataFrame, min_weekly_count: int, min_weeks: int = 2
) -> DataFrame:
    """Find runs of consecutive weeks where a pair meets ``min_weekly_count``, with their peaks."""
    by_week = baskets.withColumn("week", trunc("purchase_date", "week"))
    week_rank = row_number().over(Window.partitionBy("itemset").orderBy("week"))
    return (
        frequent_pairs(by_week, min_weekly_count, by=["week"])
        .withColumn("run", date_sub("week", week_rank * 7))
        .groupBy("itemset", "run")
        .agg(
            F.min("week").alias("first_week"),
            expr("int(count(*)) AS weeks"),
            F.sum("support").alias("support"),
            expr("min(struct(-support, week)).week AS peak_week"),
        )
        .filter(col("weeks") >= min_weeks)
        .drop("run")
    )


def _count_segment_supports(
    baskets: DataFrame, segment_col: str, min_count: int, max_size: int
) -> tuple[DataFrame, StagedFrame]:
    """Return per-segment supports of itemsets frequent in any segment, and the segment sizes."""
    labelled = materialize(
        normalize_baskets(baskets).select(segment_col, "items").dropna()
    )
    sizes = stage(
        labelled.groupBy(segment_col).agg(count("*").alias("baskets")),
        total=expr("ifnull(sum(baskets), 1)"),
    )
    if sizes.rows <= _MAX_COUNTED_SEGMENTS:
        return (
            _count_segment_supports_single_pass(
                labelled, sizes, segment_col, min_count, max_size
            ),
            sizes,
        )
    frequent = mine(labelled, min_count, max_size, by=[segment_col]).itemsets
    return ItemsetIndex(frequent).count(labelled, by=[segment_col]), sizes


def _count_segment_supports_single_pass(
    baskets: DataFrame,
    sizes: StagedFrame,
    segment_col: str,
    min_count: int,
    max_size: int,
) -> DataFrame:
    """Compute the supports for :func:`_count_segment_supports` without a separate matching pass.

    An itemset that is frequent in a segment is also frequent overall, so all baskets are mined
    together. Every segment but the first gets a counter; the first one's support is the remainder.
    """
    segment_index = row_number().over(Window.orderBy(segment_col)) - 1
    segment_lookup = stage(
        sizes.frame.select(segment_col, segment_index.alias("_place"))
    )
    counters = {f"_in_{i}": expr(f"bigint(_place = {i})") for i in range(1, sizes.rows)}
    with_counters = join_lookup(baskets, segment_lookup, segment_col).withColumns(
        counters
    )
    itemsets = mine(with_counters, min_count, max_size, sums=list(counters)).itemsets
    supports = (
        itemsets.withColumn(
            "_each", array(expr(" - ".join(["support", *counters])), *counters)
        )
        .filter(array_max("_each") >= min_count)
        .selectExpr("k", "itemset", "posexplode(_each) AS (_place, support)")
        .filter("support > 0")
    )
    return join_lookup(supports, segment_lookup, "_place").select(
        segment_col, "k", "itemset", "support"
    )


def _mine_with_overall_support(
    baskets: DataFrame, segment_col: str, min_count: int, max_size: int
) -> tuple[DataFrame, int]:
    """Return each segment's frequent itemsets with overall support, and the total basket count."""
    supports, sizes = _count_segment_supports(baskets, segment_col, min_count, max_size)
    frequent = supports.withColumn(
        "overall_support", F.sum("support").over(Window.partitionBy("itemset"))
    ).filter(col("support") >= min_count)
    return (
        join_lookup(frequent, sizes, segment_col, load="baskets"),
        sizes.metrics["total"],
    )
