"""Estimates and compact summaries: sampled mining, pair sketches, reach and support quantiles."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    xxhash64,
)

from cobuy.operators.baskets import (
    VISIT_KEYS,
    normalize_baskets,
    build_baskets,
    count_distinct_baskets,
)
from cobuy.operators.growth import mine
from cobuy.operators.matching import ItemsetIndex
from cobuy.plans.expansion import explode_pairs, total_pair_count
from cobuy.plans.staging import stage
from cobuy.sources.filesystem import check_output_path, get_save_mode

_HASH_RANGE = 1 << 32


def sampled_itemsets(
    purchases: DataFrame,
    fraction: float,
    min_sampled_count: int,
    max_size: int,
    seed: int = 0,
) -> DataFrame:
    """Mine a sample of whole baskets and extrapolate each itemset's support as ``estimate``.

    Baskets are sampled by a seeded hash of their key. This needs no shuffle, so only sampled rows
    are grouped, and the sample is deterministic for a given seed regardless of row order.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    basket_hash = pmod(xxhash64(lit(seed), *VISIT_KEYS), lit(_HASH_RANGE))
    baskets = build_baskets(
        purchases.filter(basket_hash < fraction * _HASH_RANGE), dedupe=True
    )
    estimate = F.round(col("support") / fraction).cast("bigint")
    return mine(baskets, min_sampled_count, max_size).itemsets.select(
        "k", "itemset", estimate.alias("estimate")
    )


@dataclass(frozen=True)
class PairSketch:
    """A count-min sketch of all pair supports, stored as a table of at most depth x width cells.

    It never underestimates. With probability ``confidence``, it overestimates by at most ``error``
    times the total number of pairs across all baskets (Cormode and Muthukrishnan, 2005).
    """

    cells: DataFrame
    depth: int
    width: int

    @classmethod
    def build(cls, baskets: DataFrame, error: float, confidence: float) -> PairSketch:
        if not (0 < error < 1 and 0 < confidence < 1):
            raise ValueError("error and confidence must lie between 0 and 1")
        depth = math.ceil(-math.log(1 - confidence))
        width = math.ceil(math.e / error)
        distinct_baskets = stage(
            count_distinct_baskets(baskets), pairs=total_pair_count("items")
        )
        cells = (
            explode_pairs(
                distinct_baskets.frame,
                "items",
                "first",
                "second",
                distinct_baskets.metrics["pairs"],
            )
            .withColumn("cell", _cells(array("first", "second"), depth, width))
            .groupBy("cell")
            .agg(F.sum("copies").alias("total"))
        )
        return cls(cells, depth, width)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PairSketch:
        cells = spark.read.parquet(str(path))
        return cls(cells, **cells.schema["cell"].metadata)

    def save(self, path: str, *, overwrite: bool = False) -> None:
        """Write the cells as Parquet, storing the sketch dimensions in the column metadata."""
        check_output_path(self.cells.sparkSession, path, overwrite)
        cells_with_metadata = self.cells.withMetadata(
            "cell", {"depth": self.depth, "width": self.width}
        )
        cells_with_metadata.write.mode(get_save_mode(overwrite)).parquet(str(path))

    def estimate(self, pairs: DataFrame) -> DataFrame:
        """Return the support ``estimate`` for each distinct two-item ``itemset``."""
        return (
            pairs.select(
                "itemset", _cells(col("itemset"), self.depth, self.width).alias("cell")
            )
            .join(self.cells, "cell", "left")
            .groupBy("itemset")
            .agg(expr("min(ifnull(total, 0)) AS estimate"))
        )


def _cells(pair: Column, depth: int, width: int) -> Column:
    """Hash a pair to one cell per sketch row.

    Items are cast to strings so that the hash does not depend on their numeric type.
    """
    digest = xxhash64(pair.cast("array<string>"))
    cells = (
        row * width + pmod(xxhash64(lit(row), digest), width) for row in range(depth)
    )
    return explode(array(*cells))


def monthly_reach(
    baskets: DataFrame, itemsets: DataFrame, precision: int = 13
) -> DataFrame:
    """Compute ``support`` and a HyperLogLog sketch of ``buyers`` per itemset and ``month_start``.

    A sketch has at most ``2 ** precision`` registers; 13 gives a standard error of about 1.1%.
    """
    visits = baskets.selectExpr(
        "trunc(purchase_date, 'month') AS month_start",
        "xxhash64(customer_id) AS buyer",
        "items",
    )
    buyer_sketch = hll_sketch_agg("buyer", precision)
    return ItemsetIndex(itemsets).count(visits, ["month_start"], buyers=buyer_sketch)


def combine_reach(summaries: DataFrame) -> DataFrame:
    """Merge monthly summaries into exact ``support`` and approximate distinct ``customers``."""
    return summaries.groupBy("k", "itemset").agg(
        F.sum("support").alias("support"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("customers"),
    )


def support_quantiles(baskets: DataFrame, permilles: Sequence[int]) -> DataFrame:
    """Return the ``support`` at each ``permille`` for items (k=1) and co-occurring pairs (k=2).

    Supports are integers with a known sum, so their histogram has at most ``sqrt(2 * sum)`` rows.
    It is exact and smaller than a quantile sketch. The many itemsets with support 1 are never
    enumerated: their count is the sum minus all other supports.
    """
    staged = stage(
        normalize_baskets(baskets).select("items"),
        items=expr("ifnull(sum(size(items)), 0)"),
        pairs=expr("ifnull(sum(size(items) * (size(items) - 1L) DIV 2), 0)"),
    )
    occurrences = baskets.sparkSession.range(1, numPartitions=1).selectExpr(
        "stack(2, 1, 1L, {items}L, 2, 1L, {pairs}L)".format(**staged.metrics)
    )
    histogram = (
        mine(staged.frame, min_count=2, max_size=2)
        .itemsets.selectExpr("k", "stack(2, support, 1L, 1L, -support) AS (bin, count)")
        .union(occurrences)
        .groupBy("k", col("bin").alias("support"))
        .agg(F.sum("count").alias("count"))
        .filter("count > 0")
    )
    size_window = Window.partitionBy("k")
    return (
        histogram.withColumn(
            "so_far", F.sum("count").over(size_window.orderBy("support"))
        )
        .withColumn("sets", F.sum("count").over(size_window))
        .withColumn("permille", explode(lit(list(permilles))))
        .filter("so_far * 1000 >= sets * permille")
        .groupBy("k", "permille", "sets")
        .agg(F.min("support").alias("support"))
    )
