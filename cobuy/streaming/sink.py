"""An exactly-once streaming sink that writes to a table store."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cobuy.plans.staging import staging_scope
from cobuy.sources.store import TableStore, PendingCommit

ApplyBatch = Callable[[DataFrame, TableStore, PendingCommit], None]

# Keyword arguments of ``DataStreamWriter.trigger``, such as ``{"processingTime": "5 minutes"}``.
Trigger = Mapping[str, Any]

AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}


def start_store_stream(
    stream: DataFrame,
    output: str,
    apply_batch: ApplyBatch,
    trigger: Trigger,
    output_mode: str = "append",
    **settings: Any,
) -> StreamingQuery:
    """Run ``apply_batch`` on each micro-batch, within one commit to the store at ``output``.

    The batch id is committed atomically with its changes, so writes are idempotent: a committed
    batch that Spark replays after a restart is skipped, and a failed batch leaves no visible
    changes. Restarting with different ``settings`` is rejected, because the stored state would be
    incompatible.
    """
    store = TableStore(stream.sparkSession, output, **settings)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.note("last_batch", -1):
            # Upstream stateful operators must still process the whole batch.
            batch.write.format("noop").mode("overwrite").save()
            return
        with staging_scope(), store.commit() as commit:
            apply_batch(batch, store, commit)
            commit.notes["last_batch"] = batch_id

    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{output}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
