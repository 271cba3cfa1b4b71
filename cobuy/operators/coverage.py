"""Greedy selection of items or itemsets for maximum basket coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, desc, lit, row_number

from cobuy.errors import require_at_least
from cobuy.operators.baskets import count_distinct_baskets
from cobuy.plans.ranking import rows_to_dataframe
from cobuy.plans.staging import materialize


def select_covering_items(
    baskets: DataFrame, picks: int, shortlist: int = 128
) -> DataFrame:
    """Greedily select up to ``picks`` items, each covering the most uncovered baskets.

    Marginal gains never increase, so they can be evaluated lazily. Baskets are restricted to the
    top ``shortlist`` items, which leaves few distinct baskets. Items are selected from these while
    they outrank the last computed gain of the best excluded item; only then are all baskets
    rescanned. The result matches the standard greedy algorithm.
    """
    require_at_least(1, picks=picks, shortlist=shortlist)
    distinct_baskets = materialize(count_distinct_baskets(baskets))
    selected: list[Row] = []
    while len(selected) < picks and (
        candidates := _top_marginal_gains(distinct_baskets, selected, shortlist + 1)
    ):
        best_excluded = candidates.pop() if len(candidates) > shortlist else None
        restricted = _restrict_to_items(
            _filter_uncovered_baskets(distinct_baskets, selected),
            [row.item for row in candidates],
        )
        best = candidates[:1]
        while best and (
            best_excluded is None or _place(best[0]) < _place(best_excluded)
        ):
            selected += best
            best = (
                _top_marginal_gains(restricted, selected, 1)
                if len(selected) < picks
                else []
            )
    rank_window = Window.orderBy(desc("gained"), "item")
    return rows_to_dataframe(_gains(distinct_baskets), selected).select(
        row_number().over(rank_window).alias("rank"),
        "item",
        "gained",
        F.sum("gained").over(rank_window).alias("covered"),
    )


def _restrict_to_items(baskets: DataFrame, items: list) -> DataFrame:
    filtered_items = F.filter("items", lambda item: item.isin(items)).alias("items")
    return materialize(
        baskets.groupBy(filtered_items).agg(F.sum("copies").alias("copies"))
    )


def _filter_uncovered_baskets(baskets: DataFrame, selected: list[Row]) -> DataFrame:
    selected_items = [row.item for row in selected]
    return (
        baskets.filter(~arrays_overlap("items", lit(selected_items)))
        if selected_items
        else baskets
    )


def _gains(baskets: DataFrame) -> DataFrame:
    basket_items = baskets.selectExpr("explode(items) AS item", "copies")
    return basket_items.groupBy("item").agg(F.sum("copies").alias("gained"))


def _top_marginal_gains(
    baskets: DataFrame, selected: list[Row], limit: int
) -> list[Row]:
    return (
        _gains(_filter_uncovered_baskets(baskets, selected))
        .orderBy(desc("gained"), "item")
        .take(limit)
    )


def _place(row: Row) -> tuple:
    return -row.gained, row.item
