"""Containment join: find the baskets that contain each candidate itemset.

Narrow baskets are filtered to the candidate items and deduplicated. They are then matched against a
prefix tree of the candidates, with one equi-join per level, so that only prefixes of a candidate
are extended. Items that occur in few candidates sort first, so a popular item ends paths instead of
starting them. Wide baskets would still generate too many subsets, so they are matched through an
inverted index instead, starting from each candidate's rarest item.

If the tree is too large to broadcast, the traversal uses a Bloom filter, which also avoids a
shuffle. The few false positives are removed at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    size,
    when,
    xxhash64,
)

from cobuy.errors import require_at_least
from cobuy.functions.itemsets import collect_in_order, to_itemset, items_after
from cobuy.operators.baskets import normalize_baskets
from cobuy.plans.expansion import split_by_width
from cobuy.plans.joins import join_lookup, splittable_join
from cobuy.plans.limits import EXPANSION_ROWS
from cobuy.plans.sieve import BloomFilter
from cobuy.plans.staging import StagedFrame, stage, stage_with_ids

_COPIES_PER_STEP = 1 << 16


class WideBaskets:
    """The wide baskets of a dataset, staged once for reuse across candidate lists."""

    def __init__(self, baskets: DataFrame) -> None:
        _, self._wide = split_by_width(baskets, "items")

    @cached_property
    def numbered(self) -> StagedFrame:
        """The wide baskets, each with a unique ID in ``_holder``."""
        return stage_with_ids(
            normalize_baskets(self._wide),
            "_holder",
            held=expr("ifnull(sum(size(items)), 0)"),
        )

    @property
    def held(self) -> StagedFrame:
        """The wide baskets exploded to one row per ``_holder`` and ``_item``."""
        row_count = self.numbered.metrics["held"]
        return self.numbered.select(
            "_holder", "explode(items) AS _item", rows=row_count
        )

    @cached_property
    def holders(self) -> StagedFrame:
        """The number of wide baskets (``_holders``) that contain each ``_item``."""
        return stage(
            self.held.frame.groupBy("_item").agg(F.count("*").alias("_holders"))
        )


class ItemsetIndex:
    """An index of itemsets of any size, built once and matched against many batches of baskets.

    Item order, duplicate itemsets and empty itemsets are ignored.
    """

    def __init__(self, itemsets: DataFrame) -> None:
        members = itemsets.select(to_itemset("itemset").alias("whole")).distinct()
        members = members.withColumn("_item", explode("whole"))
        item_counts = stage(members.groupBy("_item").agg(F.count("*").alias("_sets")))
        self._items = BloomFilter.of(item_counts, ["_item"], "_sets")
        # Use exact counts for the fingerprint so that it does not depend on the broadcast limit.
        members_with_counts = join_lookup(members, item_counts, "_item", load="_sets")
        self._prefixes = stage(
            self._items.sift(members_with_counts.withColumnRenamed("_sets", "_exact"))
            .groupBy("whole")
            .agg(
                collect_in_order("_item", "_sets").alias("path"),
                xxhash64(collect_in_order("_item", "_exact")).alias("mark"),
            )
            .selectExpr("path", "mark", "explode(sequence(1, size(path))) AS depth")
            .groupBy(expr("slice(path, 1, depth) AS _path"))
            .agg(
                expr("bool_or(depth = size(path)) AS _listed"),
                expr("bool_or(depth < size(path)) AS _extended"),
                expr("count(*) AS _sets"),
                expr("bit_xor(if(depth = size(path), mark, 0)) AS _mark"),
            ),
            depth=expr("ifnull(max(size(_path)), 1)"),
            shortest=expr("ifnull(min(if(_listed, size(_path), NULL)), 1)"),
            forks=count_if("_extended"),
            fingerprint=expr("bit_xor(_mark)"),
        ).drop("_mark")
        self._tree = BloomFilter.of(
            self._prefixes, ["_path"], "_sets", ["_listed", "_extended"]
        )

    @property
    def itemsets(self) -> DataFrame:
        """The distinct itemsets in the index."""
        return self._prefixes.frame.filter("_listed").selectExpr(
            "sort_array(_path) AS itemset"
        )

    @property
    def roots(self) -> DataFrame:
        """Each ``item`` at the first level of the prefix tree."""
        return self._prefixes.frame.filter("size(_path) = 1").selectExpr(
            "_path[0] AS item"
        )

    @property
    def fingerprint(self) -> int | None:
        """A hash that identifies the contents of the index."""
        return self._prefixes.metrics["fingerprint"]

    def match(self, baskets: DataFrame) -> DataFrame:
        """Return one row per basket and matching ``itemset``, with the basket's other columns."""
        # Explode in two steps to avoid building an array as long as a basket's duplicate count.
        return (
            self._only_listed(self._merged_matches(baskets))
            .withColumn(
                "_left", expr(f"explode(sequence(_copies, 1, -{_COPIES_PER_STEP}))")
            )
            .withColumn(
                "_copy", expr(f"explode(sequence(1, least(_left, {_COPIES_PER_STEP})))")
            )
            .drop("_copies", "_left", "_copy")
        )

    def match_with(self, baskets: DataFrame, lookup: StagedFrame) -> DataFrame:
        """Join the rows of :meth:`match` to ``lookup``, whose itemsets must all be in the index.

        Each row represents ``copies`` duplicate baskets. The join also removes false positives, so
        the matches are shuffled at most once.
        """
        matches = self._merged_matches(baskets).withColumnRenamed("_copies", "copies")
        join_key = col("itemset").try_cast(dict(lookup.frame.dtypes)["itemset"])
        return join_lookup(matches.withColumn("itemset", join_key), lookup, "itemset")

    def count(
        self,
        baskets: DataFrame,
        by: Sequence[str] = (),
        wide: WideBaskets | None = None,
        **aggregates: Column,
    ) -> DataFrame:
        """Return ``k, itemset, support`` per ``by`` group for each itemset found in the baskets.

        ``aggregates`` are extra aggregations over the basket columns and must be insensitive to
        duplicates. ``wide``, if given, must be built from the same baskets.
        """
        supports = (
            self._merged_matches(
                baskets if aggregates else baskets.select(*by, "items"), wide
            )
            .groupBy(*by, "itemset")
            .agg(
                F.sum("_copies").alias("support"),
                *(agg_expr.alias(name) for name, agg_expr in aggregates.items()),
            )
        )
        return self._only_listed(supports).select(
            *by, size("itemset").alias("k"), "itemset", "support", *aggregates
        )

    def _only_listed(self, matches: DataFrame) -> DataFrame:
        if self._tree.is_exact:
            return matches
        indexed = self.itemsets.toDF("_key")
        keyed = matches.withColumn(
            "_key", col("itemset").try_cast(dict(indexed.dtypes)["_key"])
        )
        return splittable_join(keyed, indexed, ["_key"], "left_semi").drop("_key")

    def _merged_matches(
        self, baskets: DataFrame, wide: WideBaskets | None = None
    ) -> DataFrame:
        """Return matches as the basket's other columns, ``itemset`` and a ``_copies`` count.

        Every returned itemset is in its basket, but a few may be false positives not in the index.
        """
        extra_cols = [name for name in baskets.columns if name != "items"]
        eligible = baskets.filter(size("items") >= self._prefixes.metrics["shortest"])
        wide = wide or WideBaskets(eligible)
        if self._can_walk(wide.numbered):
            return self._walk_prefixes(self._trimmed(eligible, extra_cols), extra_cols)
        narrow, _ = split_by_width(eligible, "items")
        matches = self._walk_prefixes(self._trimmed(narrow, extra_cols), extra_cols)
        return matches.union(
            self._probe_holders(wide, extra_cols).withColumn("_copies", lit(1))
        )

    def _can_walk(self, wide: StagedFrame) -> bool:
        """Return whether a single task could traverse the prefix tree for all wide baskets."""
        max_steps = wide.metrics["held"] * self._prefixes.metrics["forks"]
        row_limit = EXPANSION_ROWS.get(wide.frame.sparkSession)
        return not wide.rows or (
            max_steps <= row_limit and self._prefixes.fits_broadcast
        )

    def _trimmed(self, baskets: DataFrame, extra_cols: list[str]) -> DataFrame:
        """Deduplicate baskets and return their indexed items as ``_rest``, in prefix tree order.

        Baskets are keyed by a 128-bit hash while their items are looked up, so a single shuffle of
        narrow rows both regroups the items and deduplicates the baskets.
        """
        hash_exprs = ["xxhash64(items) AS _high", "xxhash64(1, items) AS _low"]
        hashed = normalize_baskets(baskets).selectExpr("*", *hash_exprs)
        hashed = hashed.select(
            *extra_cols, "_high", "_low", explode("items").alias("_item")
        )
        return (
            self._items.sift(hashed)
            .groupBy(*extra_cols, "_high", "_low")
            .agg(
                expr("sort_array(collect_set(struct(_sets, _item)))._item AS _rest"),
                expr("count(*) AS _rows"),
            )
            .filter(size("_rest") >= self._prefixes.metrics["shortest"])
            .selectExpr(*extra_cols, "_rows DIV size(_rest) AS _copies", "_rest")
        )

    def _walk_prefixes(self, trimmed: DataFrame, extra_cols: list[str]) -> DataFrame:
        min_size = self._prefixes.metrics["shortest"]
        frontier = trimmed.selectExpr(
            "*", "slice(_rest, 1, 0) AS _path", "true AS _extended"
        )
        for depth in range(self._prefixes.metrics["depth"]):
            # Below the minimum itemset size, leave enough items to reach it. From there on, a null
            # item acts as a sentinel that carries a completed match through the remaining joins.
            next_items = (
                f"slice(_rest, 1, size(_rest) - {max(0, min_size - depth - 1)})"
            )
            if depth >= min_size:
                next_items = (
                    "if(_extended, _rest, array()) || if(_listed, array(NULL), array())"
                )
            expanded = frontier.selectExpr(
                "*", f"posexplode({next_items}) AS (_position, _item)"
            ).select(
                *extra_cols,
                "_copies",
                expr("if(_item IS NULL, _path, _path || array(_item)) AS _path"),
                when(col("_item").isNull(), array())
                .otherwise(items_after("_rest", "_position"))
                .alias("_rest"),
            )
            frontier = self._tree.sift(expanded)
        return frontier.filter("_listed").selectExpr(
            *extra_cols, "sort_array(_path) AS itemset", "_copies"
        )

    def _probe_holders(self, wide: WideBaskets, extra_cols: list[str]) -> DataFrame:
        members = self.itemsets.withColumn("_item", explode("itemset"))
        rarest_items = (
            join_lookup(members, wide.holders, "_item")
            .groupBy("itemset")
            .agg(
                min_by("_item", "_holders").alias("_item"), F.count("*").alias("_found")
            )
            .filter("_found = size(itemset)")
        )
        required_items = join_lookup(rarest_items, wide.held, "_item").selectExpr(
            "_holder", "itemset", "explode(itemset) AS _item"
        )
        matches = (
            join_lookup(required_items, wide.held, ["_holder", "_item"], "left_semi")
            .groupBy("_holder", "itemset")
            .agg(F.count("*").alias("_found"))
            .filter("_found = size(itemset)")
        )
        if extra_cols:
            matches = matches.join(wide.numbered.frame.drop("items"), "_holder")
        return matches.select(*extra_cols, "itemset")


def match_itemsets(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Return the basket's other columns, ``k`` and ``itemset`` for each basket-itemset match."""
    matches = ItemsetIndex(itemsets).match(baskets)
    return matches.select(*matches.columns[:-1], size("itemset").alias("k"), "itemset")


def count_support(
    baskets: DataFrame,
    candidates: DataFrame,
    min_count: int = 1,
    wide: WideBaskets | None = None,
) -> DataFrame:
    """Return ``k, itemset, support`` for the candidates found in at least ``min_count`` baskets.

    With ``min_count=0``, candidates with zero support are included. Calls on the same baskets can
    share one ``wide`` instance, which saves a scan on each subsequent call.
    """
    require_at_least(0, min_count=min_count)
    index = ItemsetIndex(candidates)
    supports = index.count(baskets, wide=wide)
    if min_count:
        return supports.filter(col("support") >= min_count)
    return index.itemsets.join(supports, "itemset", "left").selectExpr(
        "size(itemset) AS k", "itemset", "ifnull(support, 0) AS support"
    )
