"""Association measures for item pairs and rules.

The arguments are basket counts: ``joint_count`` for baskets containing both sides, ``left`` and
``right`` for those containing each side, and ``total`` for all baskets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, log, try_divide, when


def exact_product(first: Column | int, second: Column | int) -> Column:
    """Multiply two counts as decimals to avoid 64-bit overflow on large datasets."""
    return lit(first).cast("decimal(19,0)") * lit(second).cast("decimal(18,0)")


def lift(
    joint_count: Column, left: Column, right: Column, total: Column | int
) -> Column:
    """Compute the ratio of observed co-occurrences to those expected under independence."""
    return try_divide(joint_count.cast("double") * total, left.cast("double") * right)


def jaccard(joint_count: Column, left: Column, right: Column) -> Column:
    """Compute Jaccard similarity: baskets with both sides divided by baskets with either."""
    return joint_count / (left + right - joint_count)


def conviction(
    joint_count: Column, left: Column, right: Column, total: Column | int
) -> Column:
    """Compute the ratio of expected to observed rule violations, or null if confidence is 1."""
    return try_divide(
        (total - right).cast("double") * left,
        (left - joint_count).cast("double") * total,
    )


def g_statistic(
    joint_count: Column, left: Column, right: Column, total: Column | int
) -> Column:
    """Compute the log-likelihood ratio (G-test) for independence in the 2x2 contingency table."""
    cells = [
        (joint_count, left, right),
        (left - joint_count, left, total - right),
        (right - joint_count, total - left, right),
        (total - left - right + joint_count, total - left, total - right),
    ]
    return 2 * sum(
        when(
            observed > 0, observed * log(lift(observed, row_sum, col_sum, total))
        ).otherwise(0.0)
        for observed, row_sum, col_sum in cells
    )
