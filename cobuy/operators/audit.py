"""Consistency checks for saved mining results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cobuy.operators.candidates import with_subset_supports
from cobuy.operators.matching import count_support
from cobuy.operators.mining import frequent_pairs
from cobuy.plans.staging import materialize


def audit_itemsets(saved_itemsets: DataFrame) -> DataFrame:
    """Return the saved itemsets that are inconsistent with a single complete mining run.

    An itemset is reported if its rows disagree on support (``conflicting``), or if any immediate
    subset is missing (``missing_subsets``) or has lower support than it (``weaker_subsets``).
    """
    itemsets = materialize(
        saved_itemsets.groupBy("k", "itemset").agg(
            F.max("support").alias("support"),
            expr("min(support) < max(support) AS conflicting"),
        )
    )
    return (
        with_subset_supports(itemsets, itemsets)
        .groupBy(*itemsets.columns)
        .agg(
            expr("int(count_if(k > 1 AND subset_support IS NULL)) AS missing_subsets"),
            expr("int(count_if(subset_support < support)) AS weaker_subsets"),
        )
        .filter("conflicting OR missing_subsets > 0 OR weaker_subsets > 0")
        .select(
            "k",
            "itemset",
            "support",
            "missing_subsets",
            "weaker_subsets",
            "conflicting",
        )
    )


def diff_pairs(baskets: DataFrame, saved_pairs: DataFrame, min_count: int) -> DataFrame:
    """Compare current and saved frequent pairs, labelling each ``new``, ``gone`` or ``kept``.

    Pairs that are no longer frequent are recounted to get their actual ``support``, which may be 0.
    """
    baseline = saved_pairs.groupBy("itemset").agg(
        F.max("support").alias("saved_support")
    )
    joined = materialize(
        baseline.join(frequent_pairs(baskets, min_count), "itemset", "full")
    )
    frequent = joined.filter("support IS NOT NULL").selectExpr(
        "itemset",
        "saved_support",
        "support",
        "if(saved_support IS NULL, 'new', 'kept') AS change",
    )
    infrequent = joined.filter("support IS NULL").select("itemset", "saved_support")
    recounted = infrequent.join(
        count_support(baskets, infrequent), "itemset", "left"
    ).selectExpr(
        "itemset", "saved_support", "ifnull(support, 0) AS support", "'gone' AS change"
    )
    return frequent.unionByName(recounted)
