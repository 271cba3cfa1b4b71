"""Pattern mining across a customer's visits: histories, trips, sequences and next-visit rules.

Window functions run over one bounded-size row per customer and date, never over raw purchases, so
partition size is bounded by the number of dates even for an account with a third of all rows.
Histories and trips have no such bound, so they are mined from one row per article.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bitwise_not,
    coalesce,
    col,
    concat,
    count_if,
    datediff,
    get,
    greatest,
    inline,
    lag,
    last,
    lead,
    lit,
    reverse,
    struct,
    transform,
    when,
)

from cobuy.errors import require_at_least
from cobuy.operators.baskets import VISIT_KEYS, build_baskets, filter_complete_purchases
from cobuy.operators.growth import mine, mine_item_rows
from cobuy.operators.histories import gather_histories
from cobuy.operators.lanes import Shape
from cobuy.operators.matching import match_itemsets
from cobuy.plans.joins import join_lookup
from cobuy.plans.limits import get_part_size
from cobuy.plans.staging import StagedFrame, materialize, stage, stage_with_ids


def history_itemsets(
    purchases: DataFrame, min_customers: int, max_size: int
) -> DataFrame:
    """Mine frequent itemsets from purchase histories, with total and same-day customer counts."""
    item_rows = _build_purchase_histories(purchases).select("holder", inline("entries"))
    same_day_shapes = {size: [(tuple(range(size)),)] for size in range(1, max_size + 1)}
    return mine_item_rows(
        item_rows, min_customers, max_size, shapes=same_day_shapes
    ).selectExpr(
        "k", "itemset", "support AS customers", "followers[0] AS same_day_customers"
    )


def repeat_purchases(purchases: DataFrame, min_count: int, max_size: int) -> DataFrame:
    """Count the ``customers`` and ``repeat_customers`` of each frequent itemset.

    ``mean_gap_days`` is the mean time between a customer's consecutive purchases of the itemset, or
    null if there are no repeats. Repurchasing an itemset implies repurchasing all its articles, so
    only repurchased articles are matched. Every other occurrence is a customer's first purchase.
    """
    itemsets = mine(build_baskets(purchases, dedupe=True), min_count, max_size).itemsets
    adjacent_items = "get(entries, at - 1).item, get(entries, at + 1).item"
    repurchased_items = _build_purchase_histories(purchases).selectExpr(
        "holder",
        f"inline(filter(entries, (entry, at) -> entry.item IN ({adjacent_items})))",
    )
    repeat_stats = (
        match_itemsets(
            materialize(build_baskets(repurchased_items, ["holder", "day"], "item")),
            itemsets,
        )
        .groupBy("itemset", "holder")
        .agg(F.expr("count(*) - 1 AS gaps"), F.expr("max(day) - min(day) AS span"))
        .filter("gaps > 0")
        .groupBy("itemset")
        .agg(
            F.count("*").alias("loyal"),
            F.sum("gaps").alias("gaps"),
            F.sum("span").alias("span"),
        )
    )
    return itemsets.join(repeat_stats, "itemset", "left").selectExpr(
        "k",
        "itemset",
        "support",
        "support - ifnull(gaps, 0) AS customers",
        "ifnull(loyal, 0) AS repeat_customers",
        "span / gaps AS mean_gap_days",
    )


def _build_purchase_histories(purchases: DataFrame) -> DataFrame:
    entry = F.expr("struct(article_id AS item, unix_date(purchase_date) AS day)")
    return gather_histories(filter_complete_purchases(purchases), entry).parts


def trip_baskets(purchases: DataFrame, max_gap_days: int) -> DataFrame:
    """Build a basket per customer and ``trip``, a session with gaps of at most ``max_gap_days``."""
    return build_baskets(
        _with_trips(purchases, max_gap_days), ["customer_id", "trip"], dedupe=True
    )


def trip_itemsets(
    purchases: DataFrame, max_gap_days: int, min_count: int, max_size: int
) -> DataFrame:
    """Mine the frequent itemsets of :func:`trip_baskets`, supporting trips of unbounded length.

    A trip is identified by the ID of its first visit, so only later visits need a lookup.
    """
    visits = stage_with_ids(build_baskets(purchases, dedupe=True), "visit").frame
    gap_days = datediff(
        "purchase_date", lag("purchase_date").over(_customer_date_window())
    )
    trip_lookup = stage(
        visits.withColumn(
            "start", when(gap_days <= max_gap_days, None).otherwise(col("visit"))
        )
        .select(
            "visit",
            last("start", ignorenulls=True)
            .over(_customer_date_window())
            .alias("start"),
        )
        .filter("start != visit")
    )
    item_rows = join_lookup(
        visits.select("visit", "items"), trip_lookup, "visit", "left"
    ).selectExpr("ifnull(start, visit) AS holder", "explode(items) AS item")
    return mine_item_rows(item_rows, min_count, max_size)


def _with_trips(purchases: DataFrame, max_gap_days: int) -> DataFrame:
    complete_purchases = filter_complete_purchases(purchases)
    gap_days = datediff(
        "purchase_date", lag("purchase_date").over(_customer_date_window())
    )
    trips = stage(
        complete_purchases.select(*VISIT_KEYS)
        .distinct()
        .withColumn("starts_trip", gap_days > max_gap_days)
        .select(
            *VISIT_KEYS,
            count_if("starts_trip").over(_customer_date_window()).alias("trip"),
        )
    )
    return join_lookup(complete_purchases, trips, VISIT_KEYS)


def next_visit_rules(purchases: DataFrame, min_count: int) -> DataFrame:
    """Mine article rules between consecutive visits, with support, confidence and mean gap.

    Each transition from one visit to the next is mined as one basket, with articles tagged as
    earlier or later. Only pairs with one of each are counted, and the frequent ones become rules.
    """
    visits = stage_with_ids(
        build_baskets(purchases, dedupe=True),
        "visit",
        lowest=F.min(array_min("items")),
        highest=F.max(array_max("items")),
        widest=F.expr("ifnull(max(size(items)), 0)"),
    )
    encoding = _get_step_markers(visits)
    itemsets = mine(
        _steps(visits).select(encoding.items.alias("items"), "gap_days"),
        min_count,
        2,
        sums=["gap_days"],
        compatible=lambda left, right: encoding.is_later(left)
        != encoding.is_later(right),
    ).itemsets
    visits.release()
    first = get("itemset", 0)
    second = get("itemset", 1)
    antecedent_supports = stage(
        itemsets.filter((col("k") == 1) & ~encoding.is_later(first)).select(
            encoding.article(first).alias("from_article"),
            col("support").alias("starts"),
        )
    )
    rules = itemsets.filter("k = 2").withColumn("from_article", encoding.article(first))
    return join_lookup(
        rules, antecedent_supports, "from_article", load="starts"
    ).select(
        "from_article",
        encoding.article(second).alias("to_article"),
        "support",
        F.expr("support / starts AS confidence"),
        F.expr("gap_days / support AS mean_gap_days"),
    )


def _steps(visits: StagedFrame) -> DataFrame:
    """Return ``items``, ``next_items`` and ``gap_days`` for each visit except a customer's last.

    Baskets are shuffled along with their dates. Very wide ones are replaced by their visit ID and
    joined back afterwards, so a customer's window partition stays bounded by the number of dates.
    """
    part_size = get_part_size(visits.frame.sparkSession)
    is_wide = F.size("items") > part_size
    transitions = (
        visits.frame.withColumn("visit", when(is_wide, col("visit")))
        .withColumn("items", when(~is_wide, col("items")))
        .select(
            "visit",
            "items",
            *(
                lead(name).over(_customer_date_window()).alias(f"next_{name}")
                for name in ("visit", "items")
            ),
            datediff(
                lead("purchase_date").over(_customer_date_window()), "purchase_date"
            ).alias("gap_days"),
        )
        .filter("gap_days IS NOT NULL")
    )
    if visits.metrics["widest"] <= part_size:
        return transitions
    transitions = materialize(transitions)
    is_complete = F.expr("visit IS NULL AND next_visit IS NULL")
    wide_visits = stage(visits.frame.filter(is_wide))
    wide_transitions = transitions.filter(~is_complete)
    for visit_col, items_col in (("visit", "items"), ("next_visit", "next_items")):
        lookup = wide_visits.select(f"visit AS {visit_col}", "items AS _wide")
        wide_transitions = join_lookup(wide_transitions, lookup, visit_col, "left")
        wide_transitions = wide_transitions.withColumn(
            items_col, coalesce(items_col, "_wide")
        ).drop("_wide")
    return transitions.filter(is_complete).unionByName(wide_transitions)


@dataclass(frozen=True)
class _TransitionEncoding:
    """A transition's articles encoded as one sorted ``items`` array, with decoders for an item."""

    items: Column
    is_later: Callable[[Column], Column]
    article: Callable[[Column], Column]


def _get_step_markers(visits: StagedFrame) -> _TransitionEncoding:
    """Encode earlier/later in the sign bit when article IDs allow, as structs take more space."""
    min_id = visits.metrics["lowest"]
    max_id = visits.metrics["highest"]
    if not isinstance(min_id, int) or max_id - min_id >= 2**63:
        tagged_items = concat(
            _tag_items("items", False), _tag_items("next_items", True)
        )
        return _TransitionEncoding(
            tagged_items, lambda item: item["later"], lambda item: item["article"]
        )
    offset = lit(min_id).cast("bigint")
    article_type = visits.frame.schema["items"].dataType.elementType
    earlier_items = transform(
        reverse("items"), lambda article: bitwise_not(article - offset)
    )
    return _TransitionEncoding(
        concat(
            earlier_items, transform("next_items", lambda article: article - offset)
        ),
        lambda item: item >= 0,
        lambda item: (greatest(item, bitwise_not(item)) + offset).cast(article_type),
    )


def mine_sequential_patterns(
    purchases: DataFrame, min_customers: int, max_items: int = 3
) -> DataFrame:
    """Mine sequences of two or more visits, with any gaps, shared by at least ``min_customers``.

    ``pattern`` is an array of itemsets with at most ``max_items`` articles in total, including
    repeats. A customer who matches a pattern has bought all its articles. Frequent itemsets are
    therefore mined from purchase histories, and the purchase days stored with the articles
    determine which orderings of an itemset each customer matches.
    """
    require_at_least(2, max_items=max_items)
    item_rows = _build_purchase_histories(purchases).select("holder", inline("entries"))
    shapes = {
        size: list(_generate_pattern_shapes(size, max_items))
        for size in range(1, max_items + 1)
    }
    orderings = (
        when(col("k") == size, _build_item_orderings(size_shapes))
        for size, size_shapes in shapes.items()
    )
    return (
        mine_item_rows(item_rows, min_customers, max_items, shapes=shapes)
        .filter(array_max("followers") >= min_customers)
        .select(inline(coalesce(*orderings)))
        .filter(col("customers") >= min_customers)
    )


def _build_item_orderings(shapes: list[Shape]) -> Column:
    orderings = (
        struct(
            _build_pattern_column(shape).alias("pattern"),
            col("followers")[i].alias("customers"),
        )
        for i, shape in enumerate(shapes)
    )
    return array(*orderings)


def _generate_pattern_shapes(size: int, max_items: int) -> Iterator[Shape]:
    """Yield all assignments of ``size`` articles to two or more visits, each used at least once."""
    visits = [
        visit
        for count in range(1, size + 1)
        for visit in combinations(range(size), count)
    ]
    for length in range(2, max_items + 1):
        for shape in product(visits, repeat=length):
            if sum(map(len, shape)) <= max_items and len(set().union(*shape)) == size:
                yield shape


def _build_pattern_column(shape: Shape) -> Column:
    visit_exprs = (
        ", ".join(f"get(members, {position})" for position in visit) for visit in shape
    )
    return F.expr(
        "array(" + ", ".join(f"sort_array(array({expr}))" for expr in visit_exprs) + ")"
    )


def _tag_items(items_col: str, is_later: bool) -> Column:
    return F.expr(
        f"transform({items_col}, article -> struct({is_later} AS later, article))"
    )


def _customer_date_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("purchase_date")
