"""End-to-end mining of text files: prepare baskets, mine each level, resume interrupted runs."""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from cobuy.errors import RunMismatchError, require_at_least
from cobuy.operators.baskets import normalize_baskets, build_baskets
from cobuy.operators.candidates import generate_candidates
from cobuy.operators.growth import mine_second_level
from cobuy.operators.matching import count_support
from cobuy.operators.mining import ItemCount, frequent_items
from cobuy.plans.joins import union_all
from cobuy.plans.staging import StagedFrame, materialize, stage
from cobuy.sources.basket_files import read_baskets, write_baskets
from cobuy.sources.filesystem import Location, check_output_path
from cobuy.sources.level_files import (
    CANDIDATE,
    FREQUENT,
    Level,
    clear_stale_levels,
    read_candidates,
    read_itemsets,
    write_candidates,
    write_itemsets,
)
from cobuy.sources.purchase_log import read_purchases

# Marker file containing the run's settings and input fingerprint. Written to the output directory
# when the run starts, and to each level's directory once that level is complete.
SIGNATURE_FILE = "_RUN"


def prepare_basket_files(
    spark: SparkSession,
    log: str,
    output: str,
    *,
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Convert purchase export files to basket files without IDs, one line per customer per day.

    Returns the baskets as ``day, customer, items``.
    """
    check_output_path(spark, output, overwrite)
    baskets = materialize(_read_visit_baskets(spark, log, strict))
    write_baskets(baskets, output, id_column=None, overwrite=overwrite)
    return baskets


def mine_basket_files(
    spark: SparkSession,
    baskets: str,
    output: str,
    max_size: int,
    min_count: int,
    *,
    count: ItemCount = "occurrences",
    has_id: bool = True,
    strict: bool = False,
    overwrite: bool = False,
    resume: bool = False,
    end_early: bool = False,
) -> DataFrame:
    """Mine basket files and write the level directories ``K1``, ``K2``, ``C3``, ``K3`` and so on.

    After an empty level, the remaining levels up to ``max_size`` are written empty without
    counting, unless ``end_early`` is set. With ``resume``, levels completed by a previous run with
    the same settings and baskets are reused, and the rest are recomputed.

    Returns all frequent itemsets as ``k, itemset, support, reused``.
    """
    require_at_least(1, max_size=max_size, min_count=min_count)
    check_output_path(spark, output, overwrite or resume)
    run = _Run(
        _stage_baskets(spark, baskets, has_id, strict), output, min_count, count, resume
    )
    return run.mine(max_size, end_early, overwrite)


def mine_by_share(
    spark: SparkSession,
    baskets: str,
    output: str,
    max_size: int,
    share: Fraction,
    *,
    count: ItemCount = "occurrences",
    has_id: bool = True,
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Mine basket files using a relative minimum support, which scales with the dataset size.

    Returns all frequent itemsets as ``k, itemset, support, threshold``, where ``threshold`` is the
    exact product of ``share`` and the basket count, rounded up.
    """
    require_at_least(1, max_size=max_size)
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    check_output_path(spark, output, overwrite)
    staged_baskets = _stage_baskets(spark, baskets, has_id, strict)
    threshold = max(1, math.ceil(Fraction(str(share)) * staged_baskets.rows))
    run = _Run(staged_baskets, output, threshold, count, resume=False)
    itemsets = run.mine(max_size, end_early=False, overwrite=overwrite)
    return itemsets.drop("reused").withColumn(
        "threshold", lit(threshold).cast("bigint")
    )


def mine_purchase_files(
    spark: SparkSession,
    log: str,
    output: str,
    max_size: int,
    min_count: int,
    *,
    count: ItemCount = "occurrences",
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Convert purchase exports to basket files in ``baskets``, then mine them into ``levels``."""
    require_at_least(1, max_size=max_size, min_count=min_count)
    check_output_path(spark, output, overwrite)
    baskets = f"{output}/baskets"
    levels = f"{output}/levels"
    write_baskets(
        _read_visit_baskets(spark, log, strict),
        baskets,
        id_column=None,
        overwrite=overwrite,
    )
    return mine_basket_files(
        spark,
        baskets,
        levels,
        max_size,
        min_count,
        count=count,
        has_id=False,
        overwrite=overwrite,
    ).drop("reused")


def _read_visit_baskets(spark: SparkSession, log: str, strict: bool) -> DataFrame:
    return build_baskets(
        read_purchases(spark, log, strict=strict), ["day", "customer"], "item"
    )


def _stage_baskets(
    spark: SparkSession, baskets: str, has_id: bool, strict: bool
) -> StagedFrame:
    return stage(
        read_baskets(spark, baskets, has_id=has_id, strict=strict).select("items"),
        fingerprint=expr(
            "string(sum(CAST(xxhash64(sort_array(items)) AS DECIMAL(28, 0))))"
        ),
    )


class _Run:
    """A mining run that uses marker files to distinguish complete from partially written levels."""

    def __init__(
        self,
        baskets: StagedFrame,
        output: str,
        min_count: int,
        count: ItemCount,
        resume: bool,
    ) -> None:
        self._typed = baskets
        self._min_count = min_count
        self._count = count
        self._written: list[Level] = []
        self._spark = baskets.frame.sparkSession
        self._root = Location(self._spark, output)
        self._signature = signature = json.dumps(
            {
                "min_count": min_count,
                "count": count,
                "baskets": baskets.rows,
                **baskets.metrics,
            }
        )
        self._reusing = resume and bool(self._root.names())
        if not self._reusing:
            (self._root / SIGNATURE_FILE).write_text(signature)
        elif not self._is_signed(self._root):
            raise RunMismatchError(
                f"{output} was not started with these settings and baskets"
            )

    def mine(self, max_size: int, end_early: bool, overwrite: bool) -> DataFrame:
        """Write or reuse each level and return the frequent itemsets."""
        baskets = self._typed.frame
        min_count = self._min_count
        compute_items = partial(frequent_items, baskets, min_count, self._count)
        levels = [self._step(Level(FREQUENT, 1), compute_items)]
        for size in range(2, max_size + 1):
            prev_level = levels[-1]
            is_empty = prev_level.isEmpty()
            if is_empty and end_early:
                break
            make_empty = partial(prev_level.limit, 0)
            compute = partial(
                mine_second_level, normalize_baskets(baskets), prev_level, min_count
            )
            if size > 2:
                generate = (
                    make_empty
                    if is_empty
                    else partial(generate_candidates, prev_level, size)
                )
                candidates = self._step(Level(CANDIDATE, size), generate)
                compute = partial(count_support, baskets, candidates, min_count)
            levels.append(
                self._step(Level(FREQUENT, size), make_empty if is_empty else compute)
            )
        if overwrite:
            clear_stale_levels(self._spark, self._root.path, self._written)
        self._typed.release()
        return union_all(levels)

    def _step(self, level: Level, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read a level, computing it first unless it and all previous levels can be reused."""
        is_frequent = level.kind == FREQUENT
        write = write_itemsets if is_frequent else write_candidates
        read = read_itemsets if is_frequent else read_candidates
        folder = self._root / level.name
        self._reusing = self._reusing and self._is_signed(folder)
        if not self._reusing:
            write(compute(), folder.path, overwrite=True)
            (folder / SIGNATURE_FILE).write_text(self._signature)
        self._written.append(level)
        return read(self._spark, folder.path, level.size).withColumn(
            "reused", lit(self._reusing)
        )

    def _is_signed(self, folder: Location) -> bool:
        marker = folder / SIGNATURE_FILE
        return marker.exists() and marker.read_text() == self._signature
