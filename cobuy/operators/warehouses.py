"""Assign items to capacity-limited warehouses to reduce the number of parcels per basket.

This is balanced hypergraph partitioning by local search on a smoothed parcel count (Kabiljo
et al., 2017). Each sweep proposes a move per item. Only a histogram of the proposals is collected
to the driver, which selects the best moves within the capacity limits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import cache
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, desc, expr, when

from cobuy.errors import require_at_least
from cobuy.operators.baskets import count_distinct_baskets
from cobuy.plans.blocks import BasketBlocks, BlockContents
from cobuy.plans.joins import join_lookup
from cobuy.plans.ranking import with_global_rank
from cobuy.plans.staging import StagedFrame, stage, stage_with_ids

# A warehouse holding n of a basket's items counts as 1 - _SMOOTHING^n parcels. Unlike the exact
# count, this also rewards moves that only make progress towards eliminating a parcel.
_SMOOTHING = 0.6

# Only this many tenths of the items may move per sweep, so co-purchased items don't keep swapping.
_MOVING_TENTHS = 8
_GAIN_STEPS = 100


def assign_warehouses(
    baskets: DataFrame, warehouses: int, max_share: Fraction, sweeps: int = 8
) -> DataFrame:
    """Return each ``item`` with its ``support`` and assigned zero-based ``warehouse``.

    No warehouse exceeds ``max_share`` of the total support, provided such an assignment exists.
    """
    require_at_least(2, warehouses=warehouses)
    if max_share * warehouses <= 1:
        raise ValueError(
            f"{warehouses} warehouses need a share above 1/{warehouses} each"
        )
    distinct_baskets = stage_with_ids(
        count_distinct_baskets(baskets),
        "basket",
        total=expr("ifnull(sum(copies * size(items)), 0)"),
    )
    blocks = BasketBlocks(distinct_baskets.frame)
    total_support = distinct_baskets.metrics["total"]
    capacity = math.floor(max_share * total_support)

    initial = _build_initial_assignment(
        blocks.items.select("item", "support"), warehouses, total_support, capacity
    )
    assignment = stage(initial.drop("support").join(blocks.items.hint("merge"), "item"))
    for sweep in range(sweeps):
        load_aggs = {
            f"{w}": expr(f"sum(if(warehouse = {w}, support, 0))")
            for w in range(warehouses)
        }
        proposals = stage(
            _propose_moves(blocks, assignment, warehouses, sweep), **load_aggs
        )
        cells = proposals.frame.filter("cell IS NOT NULL").groupBy(
            "cell", "warehouse", "target"
        )
        cells = cells.agg(
            F.max("step").alias("gain"), F.sum("support").alias("load")
        ).collect()
        accepted_ids = choose_moves(
            cells, [proposals.metrics[name] or 0 for name in load_aggs], capacity
        )
        accepted_ids_sql = ", ".join(["NULL", *map(str, accepted_ids)])
        assignment.release()
        assignment = proposals.select(
            *blocks.items.columns,
            f"if(cell IN ({accepted_ids_sql}), target, warehouse) AS warehouse",
        )
    return assignment.frame.select("item", "support", "warehouse")


def choose_moves(cells: Sequence[Row], loads: list[int], capacity: int) -> list[int]:
    """Return the IDs of the histogram cells whose moves to apply within the capacity limits.

    All cells with positive gain are accepted first. An overloaded warehouse then rejects an inbound
    move or forces an outbound one, whichever costs less, until it is within its limit. Rejected
    cells are never reconsidered, which guarantees termination.
    """
    limits = [max(capacity, load) for load in loads]
    loads, accepted, pending = list(loads), set(), set(cells)

    def toggle_move(cell: Row) -> None:
        load_delta = -cell.load if cell in accepted else cell.load
        loads[cell.warehouse] -= load_delta
        loads[cell.target] += load_delta
        accepted.symmetric_difference_update([cell])
        pending.discard(cell)

    for cell in cells:
        if cell.gain > 0:
            toggle_move(cell)
    while overloaded := [w for w, load in enumerate(loads) if load > limits[w]]:
        inbound = [
            (cell.gain, cell) for cell in accepted if cell.target == overloaded[0]
        ]
        outbound = [
            (-cell.gain, cell) for cell in pending if cell.warehouse == overloaded[0]
        ]
        toggle_move(min(inbound + outbound)[1])
    return [cell.cell for cell in accepted]


def _propose_moves(
    blocks: BasketBlocks, assignment: StagedFrame, warehouses: int, sweep: int
) -> DataFrame:
    """Add each item's best alternative warehouse as ``target``, and a ``cell`` if it may move this sweep."""
    one_hot = array(
        *((col("warehouse") == w).cast("tinyint") for w in range(warehouses))
    )
    options_sql = "transform(costs, (cost, w) -> struct(w = warehouse, round(cost, 6), w AS target))"
    bucket_sql = f"pmod(xxhash64(item, {sweep}), 10)"
    cell_sql = f"((step * {warehouses} + warehouse) * {warehouses} + target) * 10 + {bucket_sql}"
    return (
        blocks.sum_per_item(
            assignment.frame, one_hot, warehouses, _compute_parcel_costs
        )
        .withColumnRenamed("sums", "costs")
        .withColumn("target", expr(f"array_min({options_sql}).target"))
        .withColumn(
            "gain", expr("round(costs[warehouse] - costs[target], 6) / support")
        )
        .withColumn("step", ceil(col("gain") * _GAIN_STEPS))
        .withColumn(
            "cell", expr(f"if({bucket_sql} < {_MOVING_TENTHS}, {cell_sql}, NULL)")
        )
        .drop("costs", "gain")
    )


def _compute_parcel_costs(baskets: BlockContents) -> np.ndarray:
    """Compute each item's marginal contribution to its basket's smoothed parcel count, per warehouse."""
    other_item_counts = (
        baskets.per_item(baskets.totals(baskets.vectors)) - baskets.vectors
    )
    return baskets.per_item(baskets.copies)[:, None] * _SMOOTHING**other_item_counts


def _build_initial_assignment(
    items: DataFrame, warehouses: int, total_support: int, capacity: int
) -> DataFrame:
    """Assign the few heavy items by exact bin packing, then balance the loads with light items.

    A light item fits in the spare capacity above an even share, so it cannot overload a warehouse.
    """
    is_heavy = col("support") > capacity + 1 - math.ceil(total_support / warehouses)
    heavy_items = items.filter(is_heavy).orderBy(desc("support"), "item").collect()
    warehouse_ids = _pack_bins(
        [row.support for row in heavy_items], warehouses, capacity
    )
    loads = [0] * warehouses
    for row, warehouse_id in zip(heavy_items, warehouse_ids):
        loads[warehouse_id] += row.support
    boundaries = accumulate(
        max(0, math.ceil(total_support / warehouses) - load) for load in loads[:-1]
    )
    warehouse: Column = sum(
        (col("start") >= boundary).cast("int") for boundary in boundaries
    )
    for row, warehouse_id in zip(heavy_items, warehouse_ids):
        warehouse = when(col("item") == row.item, warehouse_id).otherwise(warehouse)

    # Compute the running total over distinct support values, which are far fewer than the items.
    ranked = with_global_rank(items.filter(~is_heavy), ["support", "item"], "rank")
    weight = col("support") * count("*")
    groups = ranked.groupBy("support").agg(
        F.min("rank").alias("first"), weight.alias("weight")
    )
    offset = F.sum("weight").over(Window.orderBy("support")) - col("weight")
    light_items = join_lookup(
        ranked, stage(groups.withColumn("before", offset)), "support"
    ).selectExpr("item", "support", "before + (rank - first) * support AS start")
    all_items = light_items.unionByName(
        items.filter(is_heavy), allowMissingColumns=True
    )
    return all_items.select("item", "support", warehouse.alias("warehouse"))


def _pack_bins(sizes: list[int], num_bins: int, capacity: float) -> list[int]:
    """Assign descending ``sizes`` to bins within capacity, or to the least-loaded bin if infeasible."""

    @cache
    def can_pack(index: int, loads: tuple[int, ...]) -> bool:
        if loads[-1] > capacity or index == len(sizes):
            return loads[-1] <= capacity
        return any(
            can_pack(index + 1, with_item(loads, bin_id, index))
            for bin_id in range(num_bins)
        )

    def with_item(loads: Sequence[int], bin_id: int, index: int) -> tuple[int, ...]:
        return tuple(
            sorted(load + sizes[index] * (i == bin_id) for i, load in enumerate(loads))
        )

    assignment, loads = [], [0] * num_bins
    for index, size in enumerate(sizes):
        bins_by_load = sorted(range(num_bins), key=loads.__getitem__)
        feasible = (
            bin_id
            for bin_id in bins_by_load
            if can_pack(index + 1, with_item(loads, bin_id, index))
        )
        assignment.append(next(feasible, bins_by_load[0]))
        loads[assignment[-1]] += size
    return assignment
