"""Incremental updates to baskets and frequent itemsets for new purchases and customer erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cobuy.errors import IncompleteErasureError, require_at_least
from cobuy.jobs.basket_table import BASKETS_TABLE, MONTHLY
from cobuy.operators.baskets import VISIT_KEYS, build_baskets
from cobuy.operators.growth import mine
from cobuy.operators.matching import WideBaskets, count_support
from cobuy.plans.joins import join_lookup
from cobuy.plans.staging import materialize, stage
from cobuy.sources.store import TableStore

ITEMSETS_TABLE = "itemsets"


class ItemsetStore:
    """Basket and frequent itemset tables in one directory, committed together atomically."""

    def __init__(
        self, spark: SparkSession, path: str, min_count: int, max_size: int
    ) -> None:
        require_at_least(1, min_count=min_count, max_size=max_size)
        self._spark = spark
        self._settings = {"min_count": min_count, "max_size": max_size}
        self._tables = TableStore(spark, path, **self._settings)

    @property
    def baskets(self) -> DataFrame:
        """One row per customer per day, with distinct ``items``."""
        return self._tables.read(BASKETS_TABLE)

    @property
    def itemsets(self) -> DataFrame:
        """Rows of ``k, itemset, support``, plus the exact ``old_support`` before the last update."""
        return self._tables.read(ITEMSETS_TABLE)

    def add_purchases(self, purchases: DataFrame, load: str) -> bool:
        """Upsert a batch, which may extend existing baskets. Return False if already applied."""
        applied_loads = self._tables.note("loads", [])
        if load in applied_loads:
            return False
        baskets = build_baskets(purchases, dedupe=True)
        with self._tables.commit() as commit:
            if applied_loads:
                incoming = stage(baskets, labels=MONTHLY.touched)
                labels = incoming.metrics["labels"]
                merged, itemsets = self._extend(incoming.frame, labels)
                commit.replace_partitions(BASKETS_TABLE, merged, MONTHLY.label, labels)
            else:
                commit.replace_partitions(
                    BASKETS_TABLE, baskets, MONTHLY.label, labels=[]
                )
                result = mine(commit.read(self._spark, BASKETS_TABLE), **self._settings)
                itemsets = result.itemsets.selectExpr("*", "0L AS old_support")
            commit.replace(ITEMSETS_TABLE, itemsets)
            commit.notes["loads"] = [*applied_loads, load]
        return True

    def erase_customers(self, customers: DataFrame) -> DataFrame:
        """Delete the customers' baskets, update support counts and drop infrequent itemsets.

        Support is counted only over the deleted baskets. Returns the previously stored itemsets
        with ``support_after`` and a ``kept`` flag. Rerunning for the same customers leaves the
        tables unchanged and completes any interrupted purge.

        Superseded basket files written by this application are purged. Files from other runs are
        never deleted; if any remain, ``IncompleteErasureError`` is raised with their paths after
        the tables have been updated.
        """
        customer_ids = stage(customers.select("customer_id").distinct())
        erased = stage(
            join_lookup(self.baskets, customer_ids, "customer_id", "left_semi"),
            labels=MONTHLY.touched,
        )
        decrements = count_support(erased.frame, self.itemsets).selectExpr(
            "itemset", "support AS lost"
        )
        report = materialize(
            self.itemsets.join(decrements, "itemset", "left")
            .selectExpr(
                "k", "itemset", "support", "support - ifnull(lost, 0) AS support_after"
            )
            .withColumn("kept", col("support_after") >= self._settings["min_count"])
        )
        if erased.rows:
            labels = erased.metrics["labels"]
            affected_partitions = self._tables.read(BASKETS_TABLE, labels)
            remaining = join_lookup(
                affected_partitions, customer_ids, "customer_id", "left_anti"
            )
            updated_itemsets = report.filter("kept").selectExpr(
                "k", "itemset", "support_after AS support", "support AS old_support"
            )
            with self._tables.commit() as commit:
                commit.replace_partitions(
                    BASKETS_TABLE, remaining, MONTHLY.label, labels
                )
                commit.replace(ITEMSETS_TABLE, updated_itemsets)
        if unpurged_paths := self._tables.purge(BASKETS_TABLE):
            raise IncompleteErasureError(unpurged_paths)
        return report

    def _extend(
        self, incoming: DataFrame, labels: list[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Merge a batch and return the affected basket partitions and all frequent itemsets."""
        existing = self._tables.read(BASKETS_TABLE, labels).withColumnRenamed(
            "items", "before"
        )
        merged = materialize(
            existing.join(incoming, list(VISIT_KEYS), "full")
            .selectExpr(*VISIT_KEYS, "ifnull(before, array()) AS before", "items")
            .withColumn(
                "items", expr("sort_array(array_union(before, ifnull(items, array())))")
            )
        )
        recounted = self._recount(merged.filter("size(items) > size(before)"))
        unaffected = self.itemsets.join(recounted, "itemset", "left_anti")
        itemsets = recounted.unionByName(
            unaffected.withColumn("old_support", col("support"))
        )
        return merged.drop("before"), itemsets

    def _recount(self, changed_baskets: DataFrame) -> DataFrame:
        """Recompute support for frequent itemsets in changed baskets; all others are unaffected.

        Only the changed baskets are mined, in both their new and old versions, to get each
        itemset's support delta (``gain``). For existing itemsets, the delta is added to the stored
        support. The basket table is scanned only for new itemsets with a positive delta.
        """
        existing = stage(self.itemsets.selectExpr("itemset", "support AS old_support"))
        baskets = self.baskets.select("items")
        wide = WideBaskets(baskets)

        def prune_infrequent(level: DataFrame) -> DataFrame:
            candidates = stage(
                join_lookup(level, existing, "itemset", "left").filter(
                    "old_support > 0 OR gain > 0"
                ),
                unknown=expr("count_if(old_support IS NULL)"),
            )
            level = candidates.frame
            if candidates.metrics["unknown"]:
                counts = count_support(
                    baskets, level.filter("old_support IS NULL"), wide=wide
                )
                level = level.join(
                    counts.selectExpr("itemset", "support AS n"), "itemset", "left"
                )
                old_support = expr("coalesce(old_support, n, 0)")
                level = level.withColumn("old_support", old_support).drop("n")
            return level.filter(
                expr("old_support + gain") >= self._settings["min_count"]
            )

        versions = changed_baskets.selectExpr(
            "stack(2, items, 1, before, -1) AS (items, gain)"
        )
        result = mine(
            versions,
            1,
            self._settings["max_size"],
            sums=["gain"],
            prune=prune_infrequent,
        )
        return result.itemsets.selectExpr(
            "k", "itemset", "old_support + gain AS support", "old_support"
        )
