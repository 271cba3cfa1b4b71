"""Level-wise frequent itemset mining over projected baskets.

Each level takes one aggregation and one regrouping:

1. *Count* the occurrences of the level's itemsets and keep the frequent ones.
2. *Project*: for every basket and prefix, collect the *tail*, the items that extend the prefix to a
   frequent itemset. The pairs within a tail are the occurrences of the next level.

Tails are sorted by ascending support. Hot items therefore come last instead of forming prefixes,
and a basket of a thousand items shrinks to a few short tails after the second level. There is no
candidate generation, and the cost of a level scales with the matches of the previous level.

In *dense* baskets, where many combinations within a tail are frequent, projection increases the row
count instead of reducing it. Their last level is enumerated directly from the previous tails.

Unbounded baskets, such as a customer's full history, are passed as one row per item. They contain
too many pairs to shuffle individually, so items are partitioned into buckets (``Lanes``). Each
bucket receives the packed tails that start with one of its items and counts all levels locally.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    ceil,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    ifnull,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cobuy.errors import require_at_least
from cobuy.functions.itemsets import (
    to_column,
    collect_in_order,
    full_mask,
    items_after,
    select_items_by_mask,
)
from cobuy.operators.lanes import Lanes, Shape
from cobuy.plans.arrow_tasks import ship_library
from cobuy.plans.expansion import (
    estimate_expansion_tasks,
    explode_pairs,
    total_pair_count,
    generate_pairs_per_group,
    pairs_in_place,
    explode_pairs_tiled,
    split_by_width,
    repartition_for_expansion,
)
from cobuy.plans.joins import join_lookup, union_all
from cobuy.plans.limits import (
    EXPANSION_ROWS,
    PACKED_VALUES_PER_ROW,
    WIDE_BASKET_ITEMS,
    get_part_size,
)
from cobuy.plans.ranking import with_global_rank
from cobuy.plans.sieve import BloomFilter
from cobuy.plans.staging import StagedFrame, materialize, stage, stage_with_ids

Prune = Callable[[DataFrame], DataFrame]
PairCondition = Callable[[Column, Column], Column]

# An optimization is used when it saves, or costs at most, this multiple of a regular level's rows.
_COST_FACTOR = 4

# Maximum tail length for which all subsets are enumerated in a single pass.
_MAX_ENUMERATED_TAIL = 16

_MIN_BUCKETS = 256

# An item is hot if it accounts for more than 1 / _HOT_ITEM_SHARES of all input rows.
_HOT_ITEM_SHARES = 1024

# A bucket is processed in batches of 1 / _STEPS_PER_TASK of a task's row budget.
_STEPS_PER_TASK = 16


@dataclass(frozen=True)
class MiningResult:
    """The result of a mining run.

    Attributes:
        itemsets: the ``by`` columns, ``k``, ``itemset``, ``support``, the ``sums`` and any columns
            added by pruning.
        singles: the first level of ``itemsets``, staged for lookup joins.
        total: the number of baskets, or their total weight.
    """

    itemsets: DataFrame
    singles: StagedFrame
    total: int


def mine(
    baskets: DataFrame,
    min_count: int | Decimal,
    max_size: int | None = None,
    *,
    by: Sequence[str] = (),
    weight: Column | str | None = None,
    sums: Sequence[str] = (),
    prune: Prune | None = None,
    compatible: PairCondition | None = None,
    dense: bool = False,
) -> MiningResult:
    """Find all itemsets of up to ``max_size`` items whose ``support`` is at least ``min_count``.

    Args:
        baskets: rows whose ``items`` are sorted, without nulls or duplicates.
        by: non-null grouping columns. Each group is mined independently.
        weight: a non-negative amount that a basket adds to ``support`` instead of 1.
        sums: numeric basket columns to sum over the baskets that contain each itemset.
        prune: applies an extra filter to a counted level, and may add columns. It must be
            anti-monotone: if it drops an itemset, it must also drop every superset.
        compatible: a symmetric predicate that every pair of items in an itemset must satisfy.
            Other itemsets are never counted.
        dense: whether many of a basket's pairs are frequent. Itemsets of ``max_size`` items are
            then counted without regrouping the previous level. Does not affect the result.
    """
    miner = _PatternGrowthMiner(
        min_count, max_size, tuple(by), tuple(sums), prune, compatible, dense
    )
    distinct_baskets = miner.merged(
        baskets, lit(1) if weight is None else to_column(weight)
    )
    levels = [
        level.drop(*_member_columns(size))
        for size, level in miner.levels(distinct_baskets)
    ]
    itemsets = union_all(level.frame for level in levels)
    return MiningResult(itemsets, levels[0], distinct_baskets.metrics["total"])


def mine_second_level(
    baskets: DataFrame, singles: DataFrame, min_count: int
) -> DataFrame:
    """Return the pairs :func:`mine` would find, reusing the first level counted on these baskets.

    ``singles`` lists each frequent item once, as an ``itemset``, and may include other items. Its
    ``support`` is only used for ordering and load balancing, so it may count units, not baskets.
    """
    miner = _PatternGrowthMiner(min_count, 2)
    first_level = stage(singles.selectExpr(f"itemset[0] AS {_member(1)}", "support"))
    pairs = miner.second_level(miner.merged(baskets, lit(1)), first_level)
    return pairs.frame.drop(*_member_columns(2))


def mine_item_rows(
    item_rows: DataFrame,
    min_count: int,
    max_size: int | None = None,
    *,
    sums: Sequence[str] = (),
    shapes: Mapping[int, Sequence[Shape]] | None = None,
) -> DataFrame:
    """Mine the same ``itemsets`` as :func:`mine` from (``holder``, ``item``) rows.

    Duplicate rows are allowed. A holder's items are collected into one row only if there are few.

    Args:
        sums: non-null numeric columns that are constant per holder, summed as doubles.
        shapes: visit sequences to match, keyed by itemset size. Requires a ``day`` number per row.
            Adds the columns ``members``, the items in the order that the shapes index them, and
            ``followers``, the number of holders that match each shape.
    """
    require_at_least(1, min_count=min_count, max_size=max_size)
    spark = item_rows.sparkSession
    staged_rows = stage(
        item_rows.select(
            "holder", "item", *sums, expr("day" if shapes else "0 AS day")
        ),
        first_day=expr("ifnull(min(day), 0)"),
        span=expr("ifnull(max(day) - min(day), 0) + 1"),
    )
    item_counts = staged_rows.frame.groupBy("item").agg(F.count("*").alias("_load"))
    frequent_items = materialize(item_counts.where(col("_load") >= min_count))
    ranked_items = with_global_rank(frequent_items, ["_load", "item"], "_number")
    item_index = stage(
        ranked_items.withColumn("_number", col("_number") - 1),
        best_sellers=count_if(col("_load") > staged_rows.rows / _HOT_ITEM_SHARES),
    )
    tails = _pack_tails(staged_rows, item_index, sums)
    staged_rows.release()

    volume = tails.metrics["volume"]
    rows_per_task = EXPANSION_ROWS.get(spark)
    step_rows = math.ceil(rows_per_task / _STEPS_PER_TASK)
    num_hot_items = _max_enumerable_items(
        item_index.metrics["best_sellers"], max_size, step_rows
    )
    buckets = Lanes(
        count=max(_MIN_BUCKETS, estimate_expansion_tasks(spark, volume)),
        first_best_seller=item_index.rows - num_hot_items,
        span=staged_rows.metrics["span"],
        min_count=min_count,
        max_size=max_size,
        sums=sums,
        shapes=shapes or {},
        long_tail=get_part_size(spark),
        step_rows=step_rows,
    )
    ship_library(spark)
    itemset_counts = stage(
        _split_tails_by_bucket(tails, buckets)
        .repartition(
            estimate_expansion_tasks(spark, volume / PACKED_VALUES_PER_ROW), "_lane"
        )
        .groupBy("_lane")
        .applyInArrow(
            lambda table: buckets.tally(table), from_arrow_schema(buckets.schema)
        ),
        largest=expr("ifnull(max(size(_numbers)), 1)"),
    )
    tails.release()
    return _merge_and_decode_itemsets(itemset_counts, item_index, buckets)


def _pack_tails(
    item_rows: StagedFrame, item_index: StagedFrame, sums: Sequence[str]
) -> StagedFrame:
    """Pack each holder's frequent items into ``_tail`` and ``_codes``, splitting wide holders."""
    part_size = get_part_size(item_rows.frame.sparkSession)
    part_counts = item_rows.frame.groupBy("holder").agg(
        ceil(F.count("*") / part_size).alias("_parts")
    )
    wide_holders = stage_with_ids(part_counts.where("_parts > 1"), "_wide")
    code_type = (
        "int" if item_index.rows * item_rows.metrics["span"] < 2**31 else "bigint"
    )
    code = expr(
        "_number * {span} + day - ({first_day})".format(**item_rows.metrics)
    ).cast(code_type)
    indexed_rows = join_lookup(item_rows.frame, item_index, "item", load="_load")
    return _stage_tails(
        join_lookup(indexed_rows, wide_holders, "holder", "left")
        .withColumn("_part", expr(f"_number * _parts DIV {max(1, item_index.rows)}"))
        .groupBy("holder", "_wide", "_part", *sums)
        .agg(sort_array(collect_set(code)).alias("_codes"))
        .withColumn(
            "_tail",
            expr(f"transform(_codes, c -> int(c DIV {item_rows.metrics['span']}))"),
        )
        .withColumn("_tail", array_distinct("_tail")),
        volume=expr(
            f"ifnull(sum((least(size(_tail), {part_size}) + 1) / 2 * size(_codes)), 0)"
        ),
    )


def _max_enumerable_items(
    num_items: int, max_size: int | None, max_subsets: int
) -> int:
    """Return the largest item count, up to ``num_items``, whose subsets fit in ``max_subsets``."""
    for count in range(1, num_items + 1):
        if (
            sum(
                math.comb(count, size + 1)
                for size in range(min(count, max_size or count))
            )
            > max_subsets
        ):
            return count - 1
    return num_items


def _split_tails_by_bucket(tails: StagedFrame, buckets: Lanes) -> DataFrame:
    """Slice ``_codes`` per holder and bucket (``_lane``), from its first item in that bucket on."""
    num_salts = estimate_expansion_tasks(
        tails.frame.sparkSession, tails.rows * _STEPS_PER_TASK
    )

    def build_bucket_expr(index_expr: str) -> str:
        salted_bucket = f"-1 - pmod(hash(holder), {num_salts})"
        return f"int(if({index_expr} < {buckets.first_best_seller}, {index_expr} % {buckets.count}, {salted_bucket}))"

    volume = tails.metrics["volume"] / PACKED_VALUES_PER_ROW
    narrow_suffixes = (
        repartition_for_expansion(
            tails.frame.where("_wide IS NULL").drop("_tail"), volume
        )
        .withColumn(
            "_lanes",
            expr(
                f"transform(_codes, c -> {build_bucket_expr(f'c DIV {buckets.span}')})"
            ),
        )
        .withColumn("_lane", explode(array_distinct("_lanes")))
        .withColumn("_from", expr("int(array_position(_lanes, _lane))"))
        .withColumn("_codes", expr("slice(_codes, _from, size(_codes))"))
    )
    wide_parts = tails.frame.where("_wide IS NOT NULL")
    start_codes = stage(
        wide_parts.select("holder", "_wide", explode("_tail").alias("_number"))
        .groupBy("_wide", expr(f"{build_bucket_expr('_number')} AS _lane"))
        .agg(expr(f"min(_number) * {buckets.span}L AS _from"))
    )
    wide_suffixes = (
        join_lookup(wide_parts.repartition(num_salts), start_codes, "_wide")
        .where("element_at(_codes, -1) >= _from")
        .withColumn("_codes", expr("filter(_codes, code -> code >= _from)"))
    )
    columns = [
        "_lane",
        "_wide",
        "_part",
        "_codes",
        *(col(name).cast("double") for name in buckets.sums),
    ]
    return narrow_suffixes.select(*columns).union(wide_suffixes.select(*columns))


def _merge_and_decode_itemsets(
    itemset_counts: StagedFrame, item_index: StagedFrame, buckets: Lanes
) -> DataFrame:
    """Sum the partial counts and decode item indices back into items."""
    itemsets = (
        itemset_counts.frame.where("_is_partial")
        .groupBy("_numbers")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("support", *buckets.sums, *buckets.followers)
            )
        )
        .where(col("support") >= buckets.min_count)
        .unionByName(itemset_counts.frame.where("NOT _is_partial").drop("_is_partial"))
        .withColumn("k", F.size("_numbers"))
    )
    member_cols = _member_columns(itemset_counts.metrics["largest"])
    for i, name in enumerate(member_cols):
        keyed = itemsets.withColumn("_number", expr(f"_numbers[{i} % k]"))
        decoded = join_lookup(keyed, item_index, "_number", load="_load")
        itemsets = decoded.withColumnRenamed("item", name).drop("_load")
    members = F.slice(array(*member_cols), 1, col("k"))
    sequence_cols = [
        members.alias("members"),
        array(*buckets.followers).alias("followers"),
    ]
    extra_cols = [*buckets.sums, *(sequence_cols if buckets.shapes else [])]
    return itemsets.select(
        "k", sort_array(members).alias("itemset"), "support", *extra_cols
    )


def _stage_tails(tails: DataFrame, **metrics: Column) -> StagedFrame:
    return stage(
        tails,
        longest=expr("ifnull(max(size(_tail)), 2)"),
        pairs=total_pair_count("_tail"),
        wide_pairs=total_pair_count("_tail", WIDE_BASKET_ITEMS.get(tails.sparkSession)),
        **metrics,
    )


@dataclass(frozen=True)
class _PatternGrowthMiner:
    min_count: int | Decimal
    max_size: int | None
    by: tuple[str, ...] = ()
    sums: tuple[str, ...] = ()
    prune: Prune | None = None
    compatible: PairCondition | None = None
    dense: bool = False

    def __post_init__(self) -> None:
        require_at_least(1, max_size=self.max_size)
        if self.min_count <= 0:
            raise ValueError(f"min_count must be positive, not {self.min_count}")

    def merged(self, baskets: DataFrame, weight: Column) -> StagedFrame:
        """Deduplicate baskets and sum their weights, so each distinct basket is expanded once."""
        return stage_with_ids(
            baskets.withColumn("_weight", weight)
            .groupBy(*self.by, "items")
            .agg(*(F.sum(name).alias(name) for name in ("_weight", *self.sums))),
            "_basket",
            total=expr("ifnull(sum(_weight), 0)"),
        )

    def second_level(self, baskets: StagedFrame, singles: StagedFrame) -> StagedFrame:
        """Return the frequent pairs among ``singles`` and release the deduplicated ``baskets``."""
        tails = self._project(_explode_items(baskets.frame), singles, 1, exact=True)
        baskets.release()
        pairs = self._count(self._next_occurrences(tails, 1), 2)
        tails.release()
        return pairs

    def levels(self, source: StagedFrame) -> Iterator[tuple[int, StagedFrame]]:
        """Yield each size with its frequent itemsets, releasing ``source`` and intermediate tables.

        The last step may cover several sizes, in which case the largest size is reported.
        """
        occurrences = _explode_items(source.frame)
        size, is_last = 1, False
        while True:
            level = self._count(occurrences, size)
            yield size, level
            if is_last or size == self.max_size or level.rows <= size:
                source.release()
                return
            if self._can_skip_projection(level, size):
                yield size + 1, self._last_level(source, level, size)
                source.release()
                return
            tails = self._project(
                occurrences, level, size, exact=size == 1 and bool(self.prune)
            )
            source.release()
            source = tails
            is_last = self._can_finish_at_once(tails, size)
            if is_last:
                occurrences, size = self._all_extensions(tails, size)
            else:
                occurrences = self._next_occurrences(tails, size)
                size = size + 1

    def _count(self, occurrences: DataFrame, size: int) -> StagedFrame:
        member_cols = _member_columns(size)
        itemset_expr = f"sort_array(array_compact(array({', '.join(member_cols)})))"
        level = (
            occurrences.groupBy(*self.by, *member_cols)
            .agg(
                F.sum("_weight").alias("support"),
                *(F.sum(name).alias(name) for name in self.sums),
            )
            .where(col("support") >= self.min_count)
            .selectExpr(
                *self.by,
                f"size({itemset_expr}) AS k",
                f"{itemset_expr} AS itemset",
                "support",
                *self.sums,
                *member_cols,
            )
        )
        return stage(self.prune(level) if self.prune else level)

    def _project(
        self, occurrences: DataFrame, level: StagedFrame, size: int, exact: bool
    ) -> StagedFrame:
        """Collect the tails. Unless ``exact``, they may include Bloom filter false positives.

        False positives only produce itemsets that the next level filters out.
        """
        *prefix, last = keys = [*self.by, *_member_columns(size)]
        if exact:
            matched = join_lookup(
                occurrences, level.keep(*keys, "support"), keys, load="support"
            )
        else:
            matched = BloomFilter.of(level, keys, "support").sift(occurrences)
        width = F.size("_tail")
        wide_threshold = WIDE_BASKET_ITEMS.get(matched.sparkSession)
        triple_count = when(
            width <= wide_threshold, width / 6 * (width - 1) * (width - 2)
        )
        return _stage_tails(
            matched.groupBy("_basket", "_weight", *self.sums, *prefix)
            .agg(collect_in_order(last, "support").alias("_tail"))
            .where("size(_tail) > 1"),
            subsets=expr("ifnull(sum(pow(2, size(_tail))), 0)"),
            narrow_triples=ifnull(F.sum(triple_count), lit(0)),
        )

    def _can_skip_projection(self, level: StagedFrame, size: int) -> bool:
        """Return whether the next level is the last in dense mode and can be filtered in place."""
        return (
            self.dense
            and size > 1
            and size + 1 == self.max_size
            and self.compatible is None
            and BloomFilter.works_in_place(level)
        )

    def _last_level(
        self, tails: StagedFrame, level: StagedFrame, size: int
    ) -> StagedFrame:
        """Count the level after ``level`` directly from the ``tails`` that produced ``level``.

        Wide tails have too many triples, so they are still projected.
        """
        *prefix, first, second, third = [*self.by, *_member_columns(size + 1)]
        columns = [*prefix, first, "_weight", *self.sums]
        # Sort the last two items, since narrow and wide tails order their items differently.
        sorted_pair = [
            least(second, third).alias(second),
            greatest(second, third).alias(third),
        ]
        narrow_triples = self._narrow_triples(tails, level, size).select(
            *columns, *sorted_pair
        )
        if not tails.metrics["wide_pairs"]:
            return self._count(narrow_triples, size + 1)
        wide_pairs = self._next_occurrences(tails, size - 1, only_wide=True)
        wide_tails = self._project(wide_pairs, level, size, exact=False)
        wide_triples = explode_pairs(
            wide_tails.frame, "_tail", second, third, wide_tails.metrics["pairs"]
        )
        last_level = self._count(
            narrow_triples.union(wide_triples.select(*columns, *sorted_pair)), size + 1
        )
        wide_tails.release()
        return last_level

    def _narrow_triples(
        self, tails: StagedFrame, level: StagedFrame, size: int
    ) -> DataFrame:
        """Return the triples of narrow tails whose three pairs pass ``level``'s Bloom filter."""
        *prefix, first, second, third = [*self.by, *_member_columns(size + 1)]
        bloom_filter = BloomFilter.of(level, [*prefix, first, second])

        def filter_by_pair(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
            keyed = df.withColumns({first: col(left_col), second: col(right_col)})
            return bloom_filter.sift(keyed).drop(first, second)

        total_support = float(level.frame.agg(F.sum("support")).first()[0])
        selectivity = min(1, total_support / tails.metrics["pairs"])
        narrow_tails, _ = split_by_width(tails.frame, "_tail")
        estimated_rows = max(
            tails.metrics["pairs"], tails.metrics["narrow_triples"] * selectivity**2
        )
        pairs = (
            repartition_for_expansion(
                narrow_tails.where("size(_tail) > 2"), estimated_rows
            )
            .select("*", posexplode("_tail").alias("_start", "_a"))
            .withColumn("_tail", items_after("_tail", "_start"))
            .select("*", posexplode("_tail").alias("_at", "_b"))
        )
        triples = filter_by_pair(pairs, "_a", "_b").withColumn(
            "_c", explode(items_after("_tail", "_at"))
        )
        triples = filter_by_pair(filter_by_pair(triples, "_a", "_c"), "_b", "_c")
        return triples.withColumnsRenamed({"_a": first, "_b": second, "_c": third})

    def _can_finish_at_once(self, tails: StagedFrame, size: int) -> bool:
        """Return whether the tails are short enough to count all remaining levels in one pass."""
        row_budget = max(
            EXPANSION_ROWS.get(tails.frame.sparkSession) / _COST_FACTOR,
            tails.metrics["pairs"] * _COST_FACTOR,
        )
        return (
            size + 1 != self.max_size
            and self.compatible is None
            and tails.metrics["longest"] <= _MAX_ENUMERATED_TAIL
            and tails.metrics["subsets"] <= row_budget
        )

    def _all_extensions(self, tails: StagedFrame, size: int) -> tuple[DataFrame, int]:
        """Return the null-padded occurrences of all larger itemsets, and the largest size."""
        largest_size = size - 1 + tails.metrics["longest"]
        largest_size = min(largest_size, self.max_size or largest_size)
        extension_cols = _member_columns(largest_size)[size - 1 :]
        occurrences = (
            tails.frame.withColumn(
                "_mask", explode(sequence(lit(3), full_mask("_tail")))
            )
            .where(bit_count("_mask").between(2, len(extension_cols)))
            .withColumn("_tail", select_items_by_mask("_tail", "_mask"))
            .selectExpr(
                "*",
                *(
                    f"get(_tail, {i}) AS {name}"
                    for i, name in enumerate(extension_cols)
                ),
            )
        )
        return occurrences, largest_size

    def _next_occurrences(
        self, tails: StagedFrame, size: int, only_wide: bool = False
    ) -> DataFrame:
        pair_cols = _member(size), _member(size + 1)
        is_compatible = (
            self.compatible(*map(col, pair_cols)) if self.compatible else lit(True)
        )
        num_wide_pairs = tails.metrics["wide_pairs"]
        num_narrow_pairs = tails.metrics["pairs"] - num_wide_pairs
        narrow_tails, wide_tails = split_by_width(tails.frame, "_tail")
        if num_wide_pairs <= EXPANSION_ROWS.get(tails.frame.sparkSession):
            df = (
                wide_tails
                if only_wide
                else repartition_for_expansion(tails.frame, num_narrow_pairs)
            )
            return pairs_in_place(df, "_tail", *pair_cols).where(is_compatible)
        narrow_pairs = pairs_in_place(
            repartition_for_expansion(narrow_tails, num_narrow_pairs),
            "_tail",
            *pair_cols,
        ).where(is_compatible)
        if num_wide_pairs <= num_narrow_pairs * _COST_FACTOR:
            wide_pairs = explode_pairs_tiled(
                wide_tails, "_tail", *pair_cols, num_wide_pairs
            )
        else:
            wide_items = wide_tails.select(
                "*", posexplode("_tail").alias("_position", "_item")
            )
            wide_pairs = self._promising_wide_pairs(
                wide_items.drop("_tail"), narrow_pairs, size
            )
        wide_pairs = wide_pairs.where(is_compatible)
        return wide_pairs if only_wide else narrow_pairs.unionByName(wide_pairs)

    def _promising_wide_pairs(
        self, wide_items: DataFrame, narrow_pairs: DataFrame, size: int
    ) -> DataFrame:
        """Return the pairs of wide tails that can still be frequent, without enumerating the rest.

        ``wide_items`` has one row per ``_item`` of a wide tail, with ``_position`` as its sort key.
        The support that wide tails add to a pair is bounded by the smaller of its items' weights in
        those tails. So either both items meet the threshold in wide tails alone, or narrow tails
        must supply the remainder; the pair is then in ``narrow_pairs`` and only needs a lookup.
        """
        *prefix, first, second = [*self.by, *_member_columns(size + 1)]
        measure_cols = ["_weight", *self.sums]
        basket_cols = ["_basket", *measure_cols, *prefix]
        item_weights = stage(
            wide_items.groupBy(*prefix, "_item").agg(F.sum("_weight").alias("_load"))
        )

        frequent_entries = (
            join_lookup(wide_items, item_weights, [*prefix, "_item"], load="_load")
            .where(col("_load") >= self.min_count)
            .withColumn("_entry", struct("_position", "_item", *measure_cols))
        )
        generated_pairs = generate_pairs_per_group(
            frequent_entries, ["_basket", *prefix], "_entry", "a", "b"
        ).selectExpr(
            "_basket",
            *(f"a.{name}" for name in measure_cols),
            *prefix,
            f"a._item AS {first}",
            f"b._item AS {second}",
        )

        narrow_supports = narrow_pairs.groupBy(*prefix, first, second).agg(
            F.sum("_weight").alias("_seen")
        )
        for member_col, weight_col in (
            (first, "_first_load"),
            (second, "_second_load"),
        ):
            member_weights = item_weights.select(
                *prefix, f"_item AS {member_col}", f"_load AS {weight_col}"
            )
            narrow_supports = join_lookup(
                narrow_supports, member_weights, [*prefix, member_col]
            )
        min_weight = least("_first_load", "_second_load")
        candidates = narrow_supports.where(
            (min_weight < self.min_count)
            & (col("_seen") + min_weight >= self.min_count)
        ).selectExpr(
            *prefix,
            first,
            second,
            f"if(_first_load <= _second_load, {first}, {second}) AS _item",
            f"if(_first_load <= _second_load, {second}, {first}) AS _other",
        )
        other_items = wide_items.selectExpr("_basket", *prefix, "_item AS _other")
        matched_pairs = (
            candidates.join(wide_items.hint("merge"), [*prefix, "_item"])
            .join(other_items.hint("merge"), other_items.columns, "left_semi")
            .select(*basket_cols, first, second)
        )
        return generated_pairs.unionByName(materialize(matched_pairs))


def _explode_items(baskets: DataFrame) -> DataFrame:
    return baskets.withColumn(_member(1), explode("items")).drop("items")


def _member(position: int) -> str:
    """Return the column name for an item position. Separate columns hash faster than an array."""
    return f"_item_{position}"


def _member_columns(size: int) -> list[str]:
    return [_member(position) for position in range(1, size + 1)]
