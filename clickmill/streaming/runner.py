"""Write a stream to a store, committing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickmill.sources.store import Store


def start_stream(
    stream_df: DataFrame,
    path: str,
    process_batch: Callable[..., None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(store, batch_df, **notes)`` for each micro-batch.

    The callback must commit exactly once, with those notes. Spark replays the last batch after a
    restart. The notes record the batch ID in the same atomic commit as the data, so a replayed
    batch is detected and skipped. The query stops once all available data is processed, unless
    ``every`` sets a trigger interval such as ``"1 minute"``.

    Folders written and superseded by this run are deleted one batch later, so readers of the
    latest version have that long to finish.
    """
    store = Store(stream_df.sparkSession, path)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.notes.get("batch_id", -1):
            store.discard_superseded()
            process_batch(store, batch_df, batch_id=batch_id)
        else:
            # Stateful operators save their state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{path}/progress").start()
