"""Predict which of a month's frequent item pairs will remain frequent the next month."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    get,
    lit,
    row_number,
)

from cobuy.operators.baskets import normalize_baskets
from cobuy.operators.growth import mine
from cobuy.plans.joins import join_lookup
from cobuy.plans.staging import StagedFrame, materialize, stage

# Pair features available at month end. `weak` is the item with the lower support. `lateness` is
# the baskets' mean day of the month, which distinguishes rising from falling seasonal demand.
_FEATURES = (
    "ln(support)",
    "1 / support",
    "ln(1 + previous_support)",
    "ln(1 + earlier_months)",
    "lateness",
    "ln(weak.support)",
    "ln(strong.support)",
    "ln(1 + weak.support * 1D * strong.support / baskets)",
    "ln(1 + weak.previous_support)",
    "ln(1 + strong.previous_support)",
    "weak.lateness",
    "strong.lateness",
)


def predict_persistence(baskets: DataFrame, month: date, min_count: int) -> DataFrame:
    """Predict the ``probability`` that each frequent pair in ``month`` is frequent the next month.

    A logistic regression is trained on every earlier month, labelled by the month that follows it,
    so no data after ``month`` leaks into training. ``stays`` is the observed outcome, to the extent
    that ``baskets`` covers it.
    """
    month_start = month.replace(day=1)
    examples = materialize(_pair_months(baskets, min_count))
    training = stage(
        examples.filter(col("month_start") < month_start), stayed=count_if("stays")
    )
    predictions = _fit_and_predict(
        training, examples.filter(col("month_start") == month_start)
    )
    return predictions.select("itemset", "support", "stays", "probability")


def _pair_months(baskets: DataFrame, min_count: int) -> DataFrame:
    dated_baskets = materialize(
        normalize_baskets(baskets).selectExpr(
            "trunc(purchase_date, 'month') AS month_start",
            "day(purchase_date) AS days",
            "items",
        )
    )
    mined = mine(dated_baskets, min_count, 2, by=["month_start"], sums=["days"])
    history = materialize(
        mined.itemsets.select(
            "*",
            expr("days / support AS lateness"),
            _support_after(-1).alias("previous_support"),
            (row_number().over(_itemset_month_window()) - 1).alias("earlier_months"),
            (_support_after(1) > 0).alias("stays"),
        )
    )
    items = stage(history.filter("k = 1"))
    monthly_counts = stage(
        dated_baskets.groupBy("month_start").agg(count("*").alias("baskets"))
    )
    pairs = join_lookup(history.filter("k = 2"), monthly_counts, "month_start")
    for position, side in enumerate(("one", "other")):
        item_features = f"struct(support, previous_support, lateness) AS {side}"
        pairs = join_lookup(
            pairs.withColumn("item", get("itemset", position)),
            items.select("month_start", "itemset[0] AS item", item_features),
            ["month_start", "item"],
        )
    return pairs.selectExpr(
        "*", "least(one, other) AS weak", "greatest(one, other) AS strong"
    ).selectExpr(
        "month_start",
        "itemset",
        "support",
        "stays",
        f"array({', '.join(_FEATURES)}) AS facts",
    )


def _fit_and_predict(training: StagedFrame, to_score: DataFrame) -> DataFrame:
    num_positives = training.metrics["stayed"]
    if num_positives in (0, training.rows):
        # The training data has fewer than two classes, so fall back to the smoothed base rate.
        return to_score.withColumn(
            "probability", lit((num_positives + 1) / (training.rows + 2))
        )
    inputs = {
        "features": array_to_vector(col("facts")),
        "label": col("stays").cast("double"),
    }
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(
        training.frame.withColumns(inputs)
    )
    weights = model.coefficients.toArray().tolist()
    terms = (col("facts")[i] * weight for i, weight in enumerate(weights))
    return to_score.withColumn(
        "probability", 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    )


def _itemset_month_window() -> WindowSpec:
    month_index = expr("year(month_start) * 12 + month(month_start)")
    return Window.partitionBy("itemset").orderBy(month_index)


def _support_after(months: int) -> Column:
    """Return the itemset's support at an offset of ``months``, or 0 if it is not frequent then."""
    return coalesce(
        F.max("support").over(_itemset_month_window().rangeBetween(months, months)),
        lit(0),
    )
