"""Replay stored rows through a streaming job for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, pmod, unix_date, xxhash64
from pyspark.sql.streaming import StreamingQuery

from cobuy.plans.staging import new_scratch_path
from cobuy.sources.lines import append_lines, stream_lines

StartStream = Callable[[DataFrame], StreamingQuery]


def split_by_time(rows: DataFrame, column: str, count: int) -> list[DataFrame]:
    """Split all rows into ``count`` batches that cover equal, consecutive date ranges."""
    epoch_day = unix_date(col(column).cast("date"))
    min_day, max_day = rows.agg(F.min(epoch_day), F.max(epoch_day)).first()
    if min_day is None:
        return [rows]
    bucket = coalesce(
        floor((epoch_day - min_day) / (max_day - min_day + 1) * count), lit(0)
    )
    return [rows.filter(bucket == index) for index in range(count)]


def split_by_hash(rows: DataFrame, column: str, count: int) -> list[DataFrame]:
    """Split all rows into ``count`` batches by hashing ``column``, keeping equal keys together."""
    bucket = pmod(xxhash64(column), count)
    return [rows.filter(bucket == index) for index in range(count)]


def replay_rows(batches: Iterable[DataFrame], start_stream: StartStream) -> None:
    """Append each batch to a Parquet source directory and run the job from its checkpoint."""
    source_path = None
    for batch in batches:
        spark = batch.sparkSession
        source_path = source_path or new_scratch_path(spark, "inbox")
        batch.write.mode("append").parquet(source_path)
        start_stream(
            spark.readStream.schema(batch.schema).parquet(source_path)
        ).awaitTermination()


def replay_lines(batches: Iterable[DataFrame], start_stream: StartStream) -> None:
    """Replay batches like :func:`replay_rows`, writing the ``line`` column as text files."""
    source_path = None
    for batch in batches:
        spark = batch.sparkSession
        source_path = source_path or new_scratch_path(spark, "inbox")
        append_lines(batch, source_path)
        start_stream(stream_lines(spark, source_path)).awaitTermination()
