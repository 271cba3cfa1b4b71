"""Association rules of the form ``antecedent`` -> ``consequent``.

``confidence`` is the fraction of baskets with the antecedent that also contain the consequent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_set,
    explode,
    expr,
    lit,
    sequence,
)

from cobuy.functions import measures
from cobuy.functions.itemsets import full_mask, select_items_by_mask
from cobuy.operators.baskets import normalize_baskets
from cobuy.operators.growth import mine
from cobuy.operators.matching import match_itemsets
from cobuy.plans.joins import join_lookup
from cobuy.plans.staging import stage, stage_with_ids


def association_rules(
    itemsets: DataFrame, basket_count: int, min_confidence: float
) -> DataFrame:
    """Generate all rules from the frequent itemsets that meet ``min_confidence``.

    ``itemsets`` must be downward closed (include all subsets of each itemset), as mining output is.
    """
    supports = stage(itemsets.select("itemset", "support"))
    candidate_rules = (
        supports.frame.filter("size(itemset) > 1")
        .withColumn("mask", explode(sequence(lit(1), full_mask("itemset") - 1)))
        .select(
            select_items_by_mask("itemset", "mask").alias("antecedent"),
            select_items_by_mask("itemset", bitwise_not("mask")).alias("consequent"),
            "support",
        )
    )
    antecedents = supports.select(
        "itemset AS antecedent", "support AS antecedent_support"
    )
    consequents = supports.select(
        "itemset AS consequent", "support AS consequent_support"
    )
    rules = (
        join_lookup(
            candidate_rules, antecedents, "antecedent", load="antecedent_support"
        )
        .withColumn("confidence", expr("support / antecedent_support"))
        .filter(col("confidence") >= min_confidence)
    )
    count_cols = col("support"), col("antecedent_support"), col("consequent_support")
    return join_lookup(
        rules, consequents, "consequent", load="consequent_support"
    ).select(
        "antecedent",
        "consequent",
        "support",
        "confidence",
        measures.lift(*count_cols, basket_count).alias("lift"),
        measures.conviction(*count_cols, basket_count).alias("conviction"),
    )


def generate_single_item_rules(
    itemsets: DataFrame, min_confidence: float = 0.0
) -> DataFrame:
    """Generate the rules whose ``consequent`` is a single item.

    Every count column of ``itemsets`` is preserved, and the antecedent's counts are added with the
    prefix ``antecedent_``.
    """
    count_cols = [name for name in itemsets.columns if name not in ("k", "itemset")]
    staged_itemsets = stage(itemsets)
    rules = (
        staged_itemsets.frame.filter("k > 1")
        .withColumn("consequent", explode("itemset"))
        .selectExpr(
            "array_remove(itemset, consequent) AS antecedent", "consequent", *count_cols
        )
    )
    antecedents = staged_itemsets.select(
        "itemset AS antecedent",
        *(f"{name} AS antecedent_{name}" for name in count_cols),
    )
    return (
        join_lookup(rules, antecedents, "antecedent", load="antecedent_support")
        .withColumn("confidence", expr("support / antecedent_support"))
        .filter(col("confidence") >= min_confidence)
    )


def find_productive_rules(itemsets: DataFrame, basket_count: int) -> DataFrame:
    """Return the rules that have higher confidence than all of their sub-rules.

    A sub-rule has the same consequent and a proper subset of the antecedent. ``best_simpler`` is
    the highest sub-rule confidence, including the consequent's relative support across all baskets.
    """
    baseline_rules = itemsets.filter("k = 1").selectExpr(
        "slice(itemset, 1, 0) AS antecedent",
        "itemset[0] AS consequent",
        "support",
        f"try_divide(support, {basket_count}) AS confidence",
    )
    rules = stage(
        generate_single_item_rules(itemsets)
        .drop("antecedent_support")
        .unionByName(baseline_rules)
    )
    comparisons = (
        rules.frame.filter("size(antecedent) > 0")
        .withColumn("mask", explode(sequence(lit(0), full_mask("antecedent") - 1)))
        .withColumn("simpler", select_items_by_mask("antecedent", "mask"))
    )
    sub_rules = rules.select(
        "antecedent AS simpler", "consequent", "confidence AS rival"
    )
    return (
        join_lookup(comparisons, sub_rules, ["simpler", "consequent"])
        .groupBy(*baseline_rules.columns)
        .agg(F.max("rival").alias("best_simpler"))
        .filter("confidence > best_simpler")
    )


def validate_rules(
    baskets: DataFrame,
    is_later: Column,
    min_count: int,
    min_confidence: float,
    max_size: int,
) -> DataFrame:
    """Mine rules from earlier baskets and measure their support and confidence on later ones.

    Later baskets are counted in the same mining run with weight 0, so they do not affect which
    rules are selected.
    """
    flagged = normalize_baskets(baskets).withColumn(
        "later_support", is_later.cast("bigint")
    )
    itemsets = mine(
        flagged,
        min_count,
        max_size,
        weight=1 - col("later_support"),
        sums=["later_support"],
    ).itemsets
    return generate_single_item_rules(itemsets, min_confidence).selectExpr(
        "antecedent",
        "consequent",
        "support",
        "confidence",
        "later_support",
        "try_divide(later_support, antecedent_later_support) AS later_confidence",
    )


def complete_baskets(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``suggestions``: the consequents of matching rules that are not already in the basket."""
    baskets_with_ids = stage_with_ids(normalize_baskets(baskets), "_basket").frame
    rule_lookup = stage(rules.selectExpr("antecedent AS itemset", "consequent"))
    matches = match_itemsets(
        baskets_with_ids.select("_basket", "items"), rule_lookup.frame
    )
    consequents = (
        join_lookup(matches, rule_lookup, "itemset")
        .groupBy("_basket")
        .agg(collect_set("consequent").alias("_reached"))
    )
    return baskets_with_ids.join(consequents.hint("merge"), "_basket", "left").select(
        *baskets.columns,
        expr(
            "sort_array(array_except(ifnull(_reached, array()), items)) AS suggestions"
        ),
    )
