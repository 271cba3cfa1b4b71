"""Association rule, item affinity and recommendation queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cobuy.operators import affinity, recommend, rules
from cobuy.operators.baskets import filter_complete_purchases
from cobuy.operators.growth import mine
from cobuy.operators.mining import frequent_itemsets
from cobuy.queries.tables import stringify_arrays, read_table, load_visit_baskets

HOLDOUT_START = date(2024, 10, 1)
LIST_LENGTH = 12


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate rules from frequent pairs and triples, with confidence, lift and conviction."""
    mining_result = mine(load_visit_baskets(spark, data_dir), min_count=20, max_size=3)
    return stringify_arrays(
        rules.association_rules(
            mining_result.itemsets, mining_result.total, min_confidence=0.5
        )
    )


def productive_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checkout rules with higher confidence than all of their generalizations."""
    checkouts = read_table(spark, data_dir, "checkouts")
    itemsets = frequent_itemsets(checkouts, min_count=20, max_size=4)
    return stringify_arrays(rules.find_productive_rules(itemsets, checkouts.count()))


def significant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positively associated pairs that pass a G-test at the 0.001 significance level."""
    pair_stats = affinity.pair_statistics(
        load_visit_baskets(spark, data_dir), min_count=5
    )
    return stringify_arrays(affinity.filter_significant_pairs(pair_stats, min_g=10.83))


def avoided_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of popular articles with at most half the support expected by chance."""
    return stringify_arrays(
        affinity.find_negatively_associated_pairs(
            load_visit_baskets(spark, data_dir), min_expected=20
        )
    )


def validate_rules_on_later_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules from the training period and evaluate them on the holdout period."""
    validated_rules = rules.validate_rules(
        load_visit_baskets(spark, data_dir),
        is_later=col("purchase_date") >= HOLDOUT_START,
        min_count=20,
        min_confidence=0.5,
        max_size=3,
    )
    return stringify_arrays(validated_rules)


def bought_together_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 'frequently bought together' list for each article."""
    companion_lists = _build_companion_lists(load_visit_baskets(spark, data_dir))
    return companion_lists.withColumnsRenamed(
        {"item": "article_id", "partner": "partner_id"}
    )


def substitute_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend substitutes that share an article's companion items but rarely co-occur with it."""
    baskets = load_visit_baskets(spark, data_dir)
    articles = read_table(spark, data_dir, "articles")
    return recommend.build_substitute_lists(
        baskets, articles, min_count=5, min_confidence=0.02, length=5
    )


def backtest_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build companion lists from the training period and measure hits and recall on the holdout."""
    baskets = load_visit_baskets(spark, data_dir)
    is_holdout = col("purchase_date") >= HOLDOUT_START
    companion_lists = _build_companion_lists(baskets.filter(~is_holdout))
    return recommend.backtest_lists(
        companion_lists, baskets.filter(is_holdout), LIST_LENGTH
    )


def complete_baskets_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each checkout with the additional items suggested by association rules."""
    checkouts = read_table(spark, data_dir, "checkouts")
    itemsets = frequent_itemsets(checkouts, min_count=20, max_size=3)
    strong_rules = rules.generate_single_item_rules(itemsets, min_confidence=0.5)
    return stringify_arrays(rules.complete_baskets(checkouts, strong_rules))


def recommend_from_copurchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend articles frequently bought together with each customer's past purchases."""
    purchases = filter_complete_purchases(read_table(spark, data_dir, "purchases"))
    pair_stats = affinity.pair_statistics(
        load_visit_baskets(spark, data_dir), min_count=20
    )
    return recommend.recommend_from_pairs(
        purchases, pair_stats, min_confidence=0.1, length=LIST_LENGTH
    )


def _build_companion_lists(baskets: DataFrame) -> DataFrame:
    return recommend.build_companion_lists(
        affinity.pair_statistics(baskets, min_count=5), LIST_LENGTH
    )
