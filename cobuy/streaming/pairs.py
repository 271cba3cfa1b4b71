"""Pair alerts and trends over a purchase stream, where baskets can receive items at any time."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from cobuy.errors import require_at_least
from cobuy.operators.baskets import VISIT_KEYS, filter_complete_purchases
from cobuy.plans.expansion import explode_pairs, total_pair_count
from cobuy.plans.joins import join_lookup
from cobuy.plans.ranking import top_per_group
from cobuy.plans.sieve import BloomFilter
from cobuy.plans.staging import StagedFrame, stage
from cobuy.sources.store import TableStore, PendingCommit
from cobuy.streaming.sink import AVAILABLE_NOW_TRIGGER, Trigger, start_store_stream

ALERTS_TABLE = "alerts"
TRENDING_TABLE = "trending"

_ENTRIES_TABLE = "entries"
_PAIR_TOTALS_TABLE = "pair_totals"
_PAIR_COLUMNS = ["first", "second"]

# Floating-point tolerance, so that pairs exactly at the threshold are not filtered out.
_ROUNDING_MARGIN = 1 - 1e-9


def alert_on_frequent_pairs(
    purchases: DataFrame,
    output: str,
    min_count: int,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append each pair to ``alerts`` once, with the time its support reached ``min_count``.

    Purchases must arrive in ``received_at`` order.
    """
    require_at_least(1, min_count=min_count)

    def apply_batch(batch: DataFrame, store: TableStore, commit: PendingCommit) -> None:
        new_pairs = _record_entries_and_find_new_pairs(batch, store, commit)
        deltas = stage(
            new_pairs.groupBy(*_PAIR_COLUMNS).agg(count("*").alias("support"))
        )
        newly_frequent = stage(
            _rows_of_contenders(store, deltas, deltas.frame, col("support"), min_count)
            .groupBy(*_PAIR_COLUMNS)
            .agg(
                expr("sum(if(is_new, support, 0)) AS gained"),
                expr(f"{min_count} - sum(if(is_new, 0, support)) AS needed"),
            )
            .filter("needed BETWEEN 1 AND gained")
        )
        if not newly_frequent.fits_broadcast:
            new_pairs = BloomFilter.of(newly_frequent, _PAIR_COLUMNS).sift(new_pairs)
        events = join_lookup(
            new_pairs, newly_frequent, _PAIR_COLUMNS, load="gained"
        ).selectExpr(
            "array(first, second) AS itemset", "completed_at AS reached_at", "needed"
        )
        earliest = top_per_group(events, "itemset", ["reached_at"], min_count)
        commit.append(
            ALERTS_TABLE,
            earliest.filter("rank = needed").select("itemset", "reached_at"),
        )
        commit.append(_PAIR_TOTALS_TABLE, deltas.frame, _sum_pair_supports)

    return start_store_stream(
        purchases, output, apply_batch, trigger, min_count=min_count
    )


def track_trending_pairs(
    purchases: DataFrame,
    output: str,
    half_life_days: float,
    min_score: float,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain ``trending``, the pairs whose exponentially decayed support reaches ``min_score``.

    Age is measured from the latest basket date. Each score is stored with its as-of day, so decay
    requires no rewrites. A score can only decrease without new baskets, so each batch only needs
    to evaluate its own pairs and those already trending.
    """
    if half_life_days <= 0:
        raise ValueError(f"half_life_days must be positive, not {half_life_days}")

    def apply_batch(batch: DataFrame, store: TableStore, commit: PendingCommit) -> None:
        new_pairs = _record_entries_and_find_new_pairs(batch, store, commit)
        latest_day = commit.notes["latest_day"] or 0
        decayed_score = expr(
            f"score * pow(0.5, ({latest_day} - day) / {float(half_life_days)}D)"
        )

        def sum_scores(scores: DataFrame) -> DataFrame:
            totals = scores.groupBy(*_PAIR_COLUMNS).agg(
                F.sum(decayed_score).alias("score")
            )
            return totals.withColumn("day", lit(latest_day))

        pair_scores = new_pairs.selectExpr(
            *_PAIR_COLUMNS, "1D AS score", "unix_date(purchase_date) AS day"
        )
        deltas = stage(sum_scores(pair_scores))
        affected = deltas.frame.unionByName(
            store.read(TRENDING_TABLE, empty=deltas.frame.schema)
        )
        candidates = _rows_of_contenders(
            store, deltas, affected, decayed_score, min_score
        )
        commit.replace(
            TRENDING_TABLE, sum_scores(candidates).filter(col("score") >= min_score)
        )
        commit.append(_PAIR_TOTALS_TABLE, deltas.frame, sum_scores)

    return start_store_stream(
        purchases,
        output,
        apply_batch,
        trigger,
        half_life_days=half_life_days,
        min_score=min_score,
    )


def _rows_of_contenders(
    store: TableStore,
    gains: StagedFrame,
    touched: DataFrame,
    amount: Column,
    threshold: float,
) -> DataFrame:
    """Return all stored and new rows for a superset of ``touched`` pairs reaching ``threshold``.

    A pair has at most n rows: one per stored directory, plus one in ``gains`` flagged ``is_new``.
    It can only reach the threshold if one row has ``amount`` >= ``threshold`` / n, which prunes
    most pairs.
    """
    stored = store.read(_PAIR_TOTALS_TABLE, empty=gains.frame.schema).withColumn(
        "is_new", lit(False)
    )
    rows = stored.unionByName(gains.frame.withColumn("is_new", lit(True)))
    row_threshold = threshold / (len(store.parts(_PAIR_TOTALS_TABLE)) + 1)
    qualifying_rows = rows.filter(amount >= row_threshold * _ROUNDING_MARGIN)
    candidates = qualifying_rows if qualifying_rows.count() < gains.rows else touched
    return BloomFilter.of(stage(candidates.select(*_PAIR_COLUMNS)), _PAIR_COLUMNS).sift(
        rows
    )


def _record_entries_and_find_new_pairs(
    batch: DataFrame, store: TableStore, commit: PendingCommit
) -> DataFrame:
    """Record the articles added to each basket and return the new pairs formed by this batch.

    Only baskets affected by the batch are looked up, and only their new entries are written.
    Returns ``purchase_date, first, second, completed_at``, one row per basket and pair.
    """
    incoming = filter_complete_purchases(batch).selectExpr(
        *VISIT_KEYS, "article_id", "received_at AS entered_at"
    )
    # New articles sort first, so pairing each with the elements after it covers every new pair.
    updated_baskets = stage(
        incoming.withColumn("is_old", lit(False))
        .unionByName(
            _read_stored_entries(store, incoming).withColumn("is_old", lit(True))
        )
        .repartition(*VISIT_KEYS)
        .groupBy(*VISIT_KEYS, "article_id")
        .agg(F.min("entered_at").alias("entered_at"), bool_or("is_old").alias("is_old"))
        .groupBy(*VISIT_KEYS)
        .agg(
            expr(
                "sort_array(collect_list(struct(is_old, article_id, entered_at))) AS held"
            )
        )
        .filter("NOT held[0].is_old"),
        pairs=total_pair_count("held"),
        latest_day=F.max(unix_date("purchase_date")),
    )
    commit.raise_note("latest_day", updated_baskets.metrics["latest_day"])
    # Sort by date during compaction so date filters can skip data using Parquet statistics.
    entries = updated_baskets.frame.select(*VISIT_KEYS, inline("held"))
    new_entries = entries.filter("NOT is_old").drop("is_old")
    commit.append(_ENTRIES_TABLE, new_entries, lambda df: df.orderBy(*VISIT_KEYS))
    baskets = updated_baskets.frame.drop("customer_id")
    return (
        explode_pairs(baskets, "held", "one", "other", updated_baskets.metrics["pairs"])
        .filter("NOT one.is_old")
        .selectExpr(
            "purchase_date",
            "least(one.article_id, other.article_id) AS first",
            "greatest(one.article_id, other.article_id) AS second",
            "greatest(one.entered_at, other.entered_at) AS completed_at",
        )
    )


def _read_stored_entries(store: TableStore, incoming: DataFrame) -> DataFrame:
    """Read the stored entries of incoming baskets. Baskets past the latest stored day have none."""
    day = unix_date("purchase_date")
    lookup_keys = stage(
        incoming.filter(day <= lit(store.note("latest_day")))
        .select(*VISIT_KEYS)
        .distinct(),
        days=collect_set(day),
    )
    dates = [
        date(1970, 1, 1) + timedelta(epoch_day)
        for epoch_day in lookup_keys.metrics["days"]
    ]
    stored = store.read(_ENTRIES_TABLE, empty=incoming.schema)
    entries_on_dates = stored.filter(col("purchase_date").isin(dates))
    return join_lookup(entries_on_dates, lookup_keys, VISIT_KEYS, "left_semi")


def _sum_pair_supports(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_PAIR_COLUMNS).agg(F.sum("support").alias("support"))
