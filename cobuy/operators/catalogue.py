"""Mining with the product catalogue: labels, price and category constraints, styles, hierarchy."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    collect_list,
    explode,
    expr,
    lit,
)

from cobuy.functions.itemsets import collect_in_order
from cobuy.operators.baskets import (
    build_baskets,
    filter_complete_purchases,
    count_distinct_baskets,
)
from cobuy.operators.growth import mine
from cobuy.plans.joins import join_lookup
from cobuy.plans.ranking import with_global_rank
from cobuy.plans.staging import StagedFrame, materialize, stage, stage_with_ids

MONEY_TYPE = "decimal(20,2)"


def with_item_attributes(
    itemsets: DataFrame, attributes: StagedFrame, item_col: str
) -> DataFrame:
    """Add ``members``, an array with each item's ``attributes`` row, in ``itemset`` order.

    ``attributes`` must be unique on ``item_col``. Unmatched items get null attributes.
    """
    lookup = attributes.select(f"`{item_col}` AS _member", "struct(*) AS _row")
    return (
        join_lookup(
            itemsets.withColumn("_member", explode("itemset")),
            lookup,
            "_member",
            "left",
        )
        .groupBy(*itemsets.columns)
        .agg(collect_in_order("_row", "_member").alias("members"))
    )


def label_itemsets(itemsets: DataFrame, articles: DataFrame) -> DataFrame:
    """Add the article ``names`` (``?`` if unknown) and their total list price, ``list_total``."""
    catalogue = stage(articles.select("article_id", "article_name", "list_price"))
    return with_item_attributes(itemsets, catalogue, "article_id").select(
        *itemsets.columns,
        array_join("members.article_name", " + ", "?").alias("names"),
        _total_list_price().alias("list_total"),
    )


def affordable_bundles(
    baskets: DataFrame,
    articles: DataFrame,
    min_count: int,
    max_total: Decimal,
    min_categories: int = 2,
) -> DataFrame:
    """Mine frequent itemsets that span at least ``min_categories`` and cost at most ``max_total``.

    Only articles with a category and a positive price qualify. Itemsets over the price limit are
    pruned during mining. The category constraint is applied afterwards, since a superset may still
    satisfy it.
    """
    eligible_articles = stage(
        articles.filter("category_id IS NOT NULL AND list_price > 0").select(
            "article_id", "category_id", "list_price"
        )
    )

    def prune_by_price(itemsets: DataFrame) -> DataFrame:
        return (
            with_item_attributes(itemsets, eligible_articles, "article_id")
            .select(
                *itemsets.columns,
                _total_list_price().alias("list_total"),
                expr("size(array_distinct(members.category_id)) AS categories"),
            )
            .filter(col("list_total") <= max_total)
        )

    bundles = mine(baskets, min_count, prune=prune_by_price).itemsets
    return bundles.filter(col("categories") >= min_categories).drop("categories")


def attribute_baskets(
    purchases: DataFrame, articles: DataFrame, attribute_col: str
) -> DataFrame:
    """Build baskets from an article attribute, such as style, instead of the article id."""
    lookup = stage(articles.select("article_id", attribute_col))
    return build_baskets(
        join_lookup(purchases, lookup, "article_id"), item=attribute_col, dedupe=True
    )


def category_ancestors(categories: DataFrame) -> DataFrame:
    """Return the transitive closure as (``category_id``, ``ancestor_id``), including self-pairs.

    Each iteration doubles the path length covered. Traversal stops at a missing parent or a cycle.
    """
    self_edges = categories.selectExpr("category_id", "category_id AS ancestor_id")
    parent_edges = categories.selectExpr("category_id", "parent_id AS ancestor_id")
    closure = stage(
        parent_edges.join(self_edges, "ancestor_id", "left_semi")
        .unionByName(self_edges)
        .distinct()
    )
    while True:
        next_hops = closure.select("category_id AS via", "ancestor_id")
        paths = join_lookup(
            closure.frame.withColumnRenamed("ancestor_id", "via"), next_hops, "via"
        )
        next_closure = stage(paths.drop("via").distinct())
        if next_closure.rows == closure.rows:
            return closure.frame
        closure = next_closure


def hierarchy_itemsets(
    purchases: DataFrame,
    articles: DataFrame,
    categories: DataFrame,
    min_count: int,
    max_size: int | None = None,
) -> DataFrame:
    """Mine generalized frequent itemsets over articles and categories at any level.

    Each basket is extended with its articles' ancestor categories. Itemsets containing both an
    item and one of its ancestors are redundant and are pruned.
    """
    valid_purchases = filter_complete_purchases(purchases)
    nodes = _hierarchy_nodes(valid_purchases, articles, category_ancestors(categories))
    article_nodes = nodes.select("article_id", "array_append(ancestors, node) AS held")
    distinct_baskets = stage_with_ids(
        count_distinct_baskets(build_baskets(valid_purchases, dedupe=True)), "basket"
    ).frame
    basket_items = distinct_baskets.select(
        "basket", "copies", explode("items").alias("article_id")
    )
    baskets = (
        join_lookup(basket_items, article_nodes, "article_id")
        .groupBy("basket", "copies")
        .agg(expr("sort_array(array_distinct(flatten(collect_list(held)))) AS items"))
    )

    def prune_redundant(itemsets: DataFrame) -> DataFrame:
        return (
            with_item_attributes(itemsets, nodes, "node")
            .filter("NOT arrays_overlap(flatten(members.ancestors), itemset)")
            .selectExpr(
                *itemsets.columns,
                "sort_array(array_compact(members.category_id)) AS category_ids",
                "sort_array(array_compact(members.article_id)) AS article_ids",
            )
        )

    result = mine(
        baskets, min_count, max_size, weight="copies", prune=prune_redundant, dense=True
    )
    return result.itemsets.select("k", "category_ids", "article_ids", "support")


def _hierarchy_nodes(
    purchases: DataFrame, articles: DataFrame, closure: DataFrame
) -> StagedFrame:
    """Assign a surrogate ``node`` id to each article and category, and list its ancestors.

    Article and category ids may collide. Consecutive ids also fit in an ``int``, which keeps
    baskets small and pair lookups cheap.
    """
    sold_articles = (
        purchases.select("article_id").distinct().join(articles, "article_id", "left")
    )
    entities = stage(
        sold_articles.selectExpr("article_id", "category_id AS lowest").unionByName(
            closure.selectExpr("category_id", "category_id AS lowest").distinct(),
            allowMissingColumns=True,
        )
    )
    ranked = with_global_rank(entities.frame, ["article_id", "category_id"], "node")
    nodes = ranked.withColumn(
        "node", expr("int(node)" if entities.rows < 2**31 else "node")
    )
    ancestor_lists = materialize(
        closure.join(
            nodes.selectExpr("category_id AS ancestor_id", "node"), "ancestor_id"
        )
        .groupBy(col("category_id").alias("lowest"))
        .agg(collect_list("node").alias("chain"))
    )
    return stage(
        nodes.join(ancestor_lists, "lowest", "left").selectExpr(
            "node",
            "article_id",
            "category_id",
            "array_remove(ifnull(chain, array()), node) AS ancestors",
        )
    )


def _total_list_price() -> Column:
    """Sum the list prices in ``members``. The result is null if any price is null."""
    return aggregate(
        "members.list_price",
        lit(0).cast(MONEY_TYPE),
        lambda total, price: (total + price).cast(MONEY_TYPE),
    )
