"""K-means clustering of baskets by their product category distribution."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
)

from cobuy.operators.baskets import VISIT_KEYS
from cobuy.plans.expansion import estimate_expansion_tasks
from cobuy.plans.joins import join_lookup
from cobuy.plans.staging import StagedFrame, materialize, stage

# Use the maximum vocabulary size so that CountVectorizer never drops a category.
_ALL_CATEGORIES = 2**31 - 1

# Approximate memory cost of a row grouped by a full category array, relative to a plain row.
_MIX_ROW_WEIGHT = 8


def cluster_baskets(
    purchases: DataFrame, articles: DataFrame, num_clusters: int, *, seed: int = 0
) -> DataFrame:
    """Return each basket's ``cluster`` and its squared ``distance`` to the cluster centroid.

    The features are each category's share of the basket's distinct articles. ``size`` counts those
    articles, excluding any without a known category. Identical baskets are deduplicated into one
    weighted training row, so they are always assigned to the same cluster.
    """
    catalogue = stage(articles.select("article_id", "category_id"))
    categorized = join_lookup(
        purchases.select(*VISIT_KEYS, "article_id"), catalogue, "article_id"
    )
    baskets = materialize(
        categorized.dropna()
        .groupBy(*VISIT_KEYS)
        .agg(collect_set(struct("category_id", "article_id")).alias("held"))
        .select(*VISIT_KEYS, sort_array("held.category_id").alias("items"))
    )
    profiles = stage(
        baskets.groupBy("items").agg(count("*").alias("copies")),
        entries=expr("ifnull(sum(size(items)), 0)"),
    )
    # Category arrays compress so well that partitioning by file size would overload each task.
    num_tasks = estimate_expansion_tasks(
        purchases.sparkSession, profiles.metrics["entries"] * _MIX_ROW_WEIGHT
    )
    assignments = stage(
        _with_distance(
            _assign_clusters(profiles, num_clusters, seed).repartition(
                num_tasks, "items"
            )
        )
    )
    return join_lookup(baskets, assignments, "items", load="copies").select(
        *VISIT_KEYS, size("items").alias("size"), "cluster", "distance"
    )


def _assign_clusters(profiles: StagedFrame, num_clusters: int, seed: int) -> DataFrame:
    if not profiles.rows:
        return profiles.frame.withColumn("cluster", lit(0))
    tokenized = profiles.frame.withColumn("words", col("items").cast("array<string>"))
    stages = [
        CountVectorizer(
            inputCol="words", outputCol="counts", vocabSize=_ALL_CATEGORIES
        ),
        Normalizer(inputCol="counts", outputCol="features", p=1.0),
        KMeans(
            k=num_clusters,
            seed=seed,
            weightCol="copies",
            predictionCol="cluster",
            maxIter=50,
        ),
    ]
    predictions = Pipeline(stages=stages).fit(tokenized).transform(tokenized)
    return materialize(predictions.select("items", "copies", "cluster"))


def _with_distance(profiles: DataFrame) -> DataFrame:
    """Add the squared distance to the exact final cluster mean, using only non-zero features.

    Both broadcast DataFrames are small, with one row per cluster.
    """
    category_shares = (
        profiles.withColumn("category_id", explode("items"))
        .groupBy("items", "copies", "cluster", "category_id")
        .agg(expr("count(*) / size(items) AS share"))
    )
    cluster_sizes = profiles.groupBy("cluster").agg(F.sum("copies").alias("baskets"))
    centroids = stage(
        category_shares.join(broadcast(cluster_sizes), "cluster")
        .groupBy("cluster", "category_id")
        .agg(expr("sum(share * copies / baskets) AS mean"))
    )
    squared_norms = centroids.frame.groupBy("cluster").agg(
        expr("sum(mean * mean) AS norm")
    )
    return (
        join_lookup(category_shares, centroids, ["cluster", "category_id"])
        .join(broadcast(squared_norms), "cluster")
        .groupBy("items", "copies", "cluster")
        .agg(
            expr("greatest(max(norm) + sum(share * (share - 2 * mean)), 0) AS distance")
        )
    )
