"""Write streaming micro-batches to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stormstock.session import new_output_path
from stormstock.sources.store import Store, TableWrite

# A batch's writes, or a context manager that yields them and cleans up after the commit.
Writes = Sequence[TableWrite] | AbstractContextManager[Sequence[TableWrite]]


def start(
    stream: DataFrame,
    store: Store,
    build_writes: Callable[[DataFrame, int], Writes],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that commits each batch's writes with its batch ID and skips replayed batches.

    With an ``interval``, such as ``"1 minute"``, the query keeps polling. Otherwise it processes
    the available data and stops. Restarting on the same store resumes from the checkpoint.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.notes.get("batch_id", -1):
            pending = build_writes(batch, batch_id)
            with (
                nullcontext(pending) if isinstance(pending, Sequence) else pending
            ) as writes:
                store.commit(*writes, batch_id=batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.path}/_stream")
        .trigger(**trigger)
        .start()
    )


def run_periodically(
    spark: SparkSession, start_query: Callable[[], StreamingQuery], interval: str
) -> StreamingQuery:
    """Run an ``availableNow`` job once per ``interval``.

    The returned query fails if the job fails, and stopping it stops the job. It is driven by a
    rate source that never runs out of input, so don't wait on it with ``processAllAvailable``.
    """

    def run_once(*_: object) -> None:
        query = start_query()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    return (
        spark.readStream.format("rate")
        .load()
        .writeStream.foreachBatch(run_once)
        .option("checkpointLocation", new_output_path(spark, "clock"))
        .trigger(processingTime=interval)
        .start()
    )
