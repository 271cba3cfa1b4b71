"""Condensed representations, negative border and threshold sweeps of a complete mining result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from cobuy.functions.itemsets import immediate_subsets
from cobuy.operators.candidates import generate_candidates, with_subset_supports
from cobuy.operators.matching import count_support
from cobuy.operators.mining import frequent_itemsets, compute_item_supports
from cobuy.plans.staging import materialize


def find_closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return frequent itemsets with no superset of equal support. They imply all other supports."""
    return (
        _with_max_superset_support(itemsets)
        .filter("_extension_support IS NULL OR _extension_support < support")
        .select(*itemsets.columns)
    )


def find_maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return frequent itemsets with no frequent superset."""
    with_superset_support = _with_max_superset_support(itemsets)
    return with_superset_support.filter("_extension_support IS NULL").select(
        *itemsets.columns
    )


def find_minimal_generators(itemsets: DataFrame, basket_count: int) -> DataFrame:
    """Return the minimal itemsets that always co-occur with other items, listed in ``implies``.

    A generator has no proper subset of equal support. These are the non-redundant rules of
    confidence 1 among the frequent itemsets: all others follow by adding items to the antecedent.
    """
    equal_support_subsets = materialize(
        with_subset_supports(itemsets, itemsets).filter(
            f"support = if(k = 1, {basket_count}, subset_support)"
        )
    )
    return (
        equal_support_subsets.filter("k > 1")
        .groupBy(col("subset").alias("generator"), "support")
        .agg(
            expr(
                "sort_array(flatten(collect_list(array_except(itemset, subset)))) AS implies"
            )
        )
        .selectExpr(
            "size(generator) AS k", "generator AS itemset", "implies", "support"
        )
        .join(equal_support_subsets, "itemset", "left_anti")
        .select("k", "itemset", "implies", "support")
    )


def find_negative_border(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Return exact supports of infrequent itemsets (k >= 3) whose proper subsets are frequent."""
    infrequent_candidates = generate_candidates(itemsets).join(
        itemsets, "itemset", "left_anti"
    )
    return count_support(baskets, infrequent_candidates, min_count=0)


def sweep_thresholds(
    baskets: DataFrame, thresholds: Sequence[int], max_size: int
) -> DataFrame:
    """Count the ``candidates`` and ``frequent`` itemsets per ``threshold`` and size ``k``.

    One run at the lowest threshold covers all others: an itemset is a candidate at any threshold up
    to its minimum subset support. Candidate pairs are derived from the item count, not enumerated.
    """
    thresholds = sorted(set(thresholds))
    itemsets = frequent_itemsets(baskets, thresholds[0], max_size)
    larger_candidates = generate_candidates(itemsets.filter(col("k") < max_size))
    candidates = (
        with_subset_supports(larger_candidates, itemsets)
        .groupBy("k", "itemset")
        .agg(F.min("subset_support").alias("support"))
        .select("k", "support")
        .unionByName(
            compute_item_supports(baskets).selectExpr(
                "1 AS k", f"{thresholds[-1]} AS support"
            )
        )
    )
    all_sizes = baskets.sparkSession.range(1, max_size + 1, numPartitions=1)
    tagged = (
        candidates.selectExpr("k", "support", "'candidate' AS role")
        .union(itemsets.selectExpr("k", "support", "'frequent'"))
        .union(
            itemsets.filter(f"k = 1 AND {max_size} > 1").selectExpr(
                "2", "support", "'paired'"
            )
        )
        .union(all_sizes.selectExpr("int(id)", f"{thresholds[-1]}", "'placeholder'"))
    )
    item_count_expr = "count_if(role = 'paired')"
    return (
        tagged.withColumn("threshold", explode(lit(thresholds)))
        .filter("support >= threshold")
        .groupBy("threshold", "k")
        .agg(
            expr(
                f"count_if(role = 'candidate') + {item_count_expr} * ({item_count_expr} - 1) DIV 2 AS candidates"
            ),
            expr("count_if(role = 'frequent') AS frequent"),
        )
    )


def _with_max_superset_support(itemsets: DataFrame) -> DataFrame:
    max_supports = (
        itemsets.select(
            explode(immediate_subsets("itemset")).alias("itemset"), "support"
        )
        .groupBy("itemset")
        .agg(F.max("support").alias("_extension_support"))
    )
    return itemsets.join(max_supports, "itemset", "left")
