"""Size thresholds at which operators switch execution plans. They never affect results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class LimitSetting:
    """An integer Spark session setting with a default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A lookup table is broadcast only if its measured size is within both limits.
BROADCAST_ROWS = LimitSetting("spark.cobuy.broadcastRows", 2_000_000)
BROADCAST_BYTES = LimitSetting("spark.cobuy.broadcastBytes", 32 << 20)

# A basket with more distinct items than this is wide: its processing is split across tasks or
# driven from the other side of the join.
WIDE_BASKET_ITEMS = LimitSetting("spark.cobuy.wideBasketItems", 64)

# Target number of output rows per task when expanding wide baskets.
EXPANSION_ROWS = LimitSetting("spark.cobuy.expansionRowsPerTask", 4_000_000)

# Number of packed array values that fit in the task memory of one generated row.
PACKED_VALUES_PER_ROW = 4

_WIDE_BASKETS_PER_PART = 16


def get_part_size(spark: SparkSession) -> int:
    """Return the number of purchases above which a purchase history is split across rows."""
    return max(1, WIDE_BASKET_ITEMS.get(spark) * _WIDE_BASKETS_PER_PART)
