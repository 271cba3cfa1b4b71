"""Build and backtest recommendations based on pair co-occurrence counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    try_divide,
)

from cobuy.functions import measures
from cobuy.operators.affinity import symmetrize_pairs, pair_statistics
from cobuy.operators.baskets import normalize_baskets
from cobuy.operators.histories import gather_histories
from cobuy.plans.expansion import explode_pairs
from cobuy.plans.joins import join_lookup
from cobuy.plans.ranking import top_per_group
from cobuy.plans.staging import materialize, stage, stage_with_ids


def build_companion_lists(pairs: DataFrame, length: int) -> DataFrame:
    """Return each item's top partners by Jaccard ``similarity``, which limits popularity bias.

    ``pairs`` is the output of ``pair_statistics``.
    """
    similarity = measures.jaccard(
        col("support"), col("item_support"), col("partner_support")
    )
    scored = symmetrize_pairs(pairs).withColumn("similarity", similarity)
    ranked = top_per_group(scored, "item", [desc("similarity"), "partner"], length)
    return ranked.select("item", "rank", "partner", "support", "similarity")


def build_substitute_lists(
    baskets: DataFrame,
    articles: DataFrame,
    min_count: int,
    min_confidence: float,
    length: int,
) -> DataFrame:
    """Return the top same-category substitutes to offer when an article is out of stock.

    X is a *companion* of Y if the rule X -> Y meets ``min_confidence`` and has a lift above 1. Two
    articles are substitutes if they share ``companions`` but are not a frequent pair themselves
    (Tan et al., *Indirect Association*, 2000). ``score`` sums the lower of the two confidences over
    the shared companions.

    A companion's confidences sum to the mean size of its baskets, so ``min_confidence`` bounds the
    fan-out per companion, even for a best seller.
    """
    pairs = materialize(symmetrize_pairs(pair_statistics(baskets, min_count)))
    rules = pairs.selectExpr("*", "support / item_support AS confidence").filter(
        f"confidence >= {min_confidence} AND confidence > partner_support / baskets"
    )
    categories = stage(
        articles.selectExpr("article_id AS partner", "category_id").dropna()
    )
    candidates = (
        join_lookup(rules, categories, "partner")
        .groupBy("item", "category_id")
        .agg(collect_list(struct("partner", "confidence")).alias("choices"))
    )
    scored = (
        explode_pairs(
            materialize(candidates.select("choices")), "choices", "one", "other"
        )
        .selectExpr(
            "stack(2, one.partner, other.partner, other.partner, one.partner) AS (item, partner)",
            "CAST(least(one.confidence, other.confidence) AS DECIMAL(13, 12)) AS confidence",
        )
        .groupBy("item", "partner")
        .agg(count("*").alias("companions"), expr("double(sum(confidence)) AS score"))
        .join(pairs, ["item", "partner"], "left_anti")
    )
    ranked = top_per_group(scored, "item", [desc("score"), "partner"], length)
    return ranked.selectExpr(
        "item AS article_id", "rank", "partner AS substitute_id", "companions", "score"
    )


def backtest_lists(
    recommendations: DataFrame, baskets: DataFrame, max_length: int
) -> DataFrame:
    """Evaluate recommendation lists against held-out baskets at each ``list_length`` cutoff.

    Each item in a basket of two or more items is a trial. ``hits`` counts the trials that recommend
    another item in the basket; ``recall`` is the mean fraction of those other items recommended.
    """
    test_baskets = stage_with_ids(
        normalize_baskets(baskets).select("items").filter("size(items) > 1"),
        "basket",
        trials=expr("ifnull(sum(size(items)), 0)"),
    )
    trial_count = test_baskets.metrics["trials"]
    trials = test_baskets.frame.selectExpr(
        "basket", "size(items) - 1 AS others", "explode(items) AS item"
    )
    actual = test_baskets.select(
        "basket", "explode(items) AS partner", rows=trial_count
    )
    predicted = join_lookup(
        trials, stage(recommendations.select("item", "rank", "partner")), "item"
    )
    gains_by_rank = (
        join_lookup(predicted, actual, ["basket", "partner"], "left_semi")
        .groupBy("basket", "item", "others")
        .agg(sort_array(collect_list("rank")).alias("ranks"))
        .selectExpr("others", "posexplode(ranks) AS (earlier_matches, list_length)")
        .groupBy("list_length")
        .agg(
            expr("count_if(earlier_matches = 0) AS hits"),
            expr("sum(1 / others) AS shares"),
        )
    )
    lengths = baskets.sparkSession.range(1, max_length + 1, numPartitions=1)
    cumulative_window = Window.orderBy("list_length")
    return (
        lengths.selectExpr("int(id) AS list_length")
        .join(gains_by_rank, "list_length", "left")
        .fillna(0)
        .select(
            "list_length",
            lit(trial_count).cast("bigint").alias("trials"),
            F.sum("hits").over(cumulative_window).alias("hits"),
            try_divide(F.sum("shares").over(cumulative_window), lit(trial_count)).alias(
                "recall"
            ),
        )
    )


def recommend_from_pairs(
    purchases: DataFrame, pairs: DataFrame, min_confidence: float, length: int
) -> DataFrame:
    """Recommend to each customer the articles most often bought with their past purchases.

    ``score`` is the highest confidence from any purchased article, and ``because_of`` identifies
    that article. An article's confidences sum to the mean size of its baskets, so
    ``min_confidence`` also bounds the join's fan-out, even for a best seller.
    """
    rules = stage(
        symmetrize_pairs(pairs)
        .selectExpr("item AS article_id", "partner", "support / item_support AS score")
        .filter(col("score") >= min_confidence)
    )
    histories = gather_histories(purchases)
    purchased = histories.parts.select("holder", explode("entries").alias("article_id"))
    scored = (
        join_lookup(purchased, rules, "article_id")
        .join(
            purchased.toDF("holder", "partner").hint("merge"),
            ["holder", "partner"],
            "left_anti",
        )
        .groupBy("holder", "partner")
        .agg(expr("min(struct(-score AS doubt, article_id)) AS best"))
        .selectExpr(
            "holder",
            "partner AS article_id",
            "-best.doubt AS score",
            "best.article_id AS because_of",
        )
    )
    ranked = top_per_group(scored, "holder", [desc("score"), "article_id"], length)
    recommendations = ranked.join(histories.customers.hint("merge"), "holder")
    return recommendations.select(
        "customer_id", "rank", "article_id", "score", "because_of"
    )
