"""Column expressions for item arrays.

An *itemset* is an array sorted in ascending order, without nulls or duplicates. Array equality is
therefore set equality, so the array can be used directly as a join and grouping key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    getbit,
    lit,
    size,
    sort_array,
    struct,
    transform,
)


def to_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning expressions unchanged."""
    return col(column) if isinstance(column, str) else column


def to_itemset(items: Column | str) -> Column:
    """Normalize a numeric or string array to an itemset. A null array becomes empty."""
    distinct_items = array_except(items, array(lit(None)))
    return coalesce(sort_array(distinct_items), array())


def sort_non_null_items(items: Column | str) -> Column:
    """Drop nulls and sort ascending, keeping duplicates. A null array becomes empty."""
    return coalesce(sort_array(array_compact(items)), array())


def items_after(items: Column | str, position: Column | str) -> Column:
    """Return the items after the zero-based ``position``."""
    return F.slice(items, to_column(position) + 2, size(items))


def immediate_subsets(itemset: Column | str) -> Column:
    """Return all (k-1)-subsets of a k-itemset."""
    return transform(itemset, lambda item: array_remove(itemset, item))


def select_items_by_mask(items: Column | str, mask: Column | str) -> Column:
    """Return the items whose corresponding bits are set in ``mask``."""
    return F.filter(items, lambda _, position: getbit(mask, position) == 1)


def full_mask(items: Column | str) -> Column:
    """Return the bitmask that selects every item, equal to the number of non-empty subsets."""
    return call_function("shiftleft", lit(1).cast("bigint"), size(items)) - 1


def collect_in_order(item: Column | str, order_by: Column | str) -> Column:
    """Aggregate ``item`` into an array sorted by ``order_by``, breaking ties by item."""
    entry = struct(to_column(order_by).alias("order"), to_column(item).alias("item"))
    return sort_array(collect_list(entry))["item"]


def comma_joined(items: Column | str) -> Column:
    """Format the items as a comma-separated string."""
    return array_join(to_column(items).cast("array<string>"), ",")
