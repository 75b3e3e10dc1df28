"""Helpers for starting, resuming and stopping streaming queries."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillflow.filesystem import Location
from tillflow.scratch import scratch_scope

_POLL_SECONDS = 1


def start_checkpointed_stream(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query, resuming from any checkpoint in `checkpoint_dir`.

    With an `interval` such as "30 seconds" the query runs until it is stopped. Without one it
    processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def sink_parquet_stream(
    stream: DataFrame,
    path: str,
    checkpoint_dir: str,
    interval: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet directory with exactly-once semantics."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return start_checkpointed_stream(writer, checkpoint_dir, interval)


def start_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call `handler(batch, load_id)` for each micro-batch.

    A batch replayed after a restart has the same rows and load ID, so the handler can write
    idempotently. Load IDs from different checkpoint directories never collide.
    """
    stream_id = (Location(stream.sparkSession, checkpoint_dir) / "stream-id").remember(
        uuid.uuid4().hex
    )

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch, f"{stream_id}-{batch_id:09d}")

    return start_checkpointed_stream(
        stream.writeStream.foreachBatch(handle_batch), checkpoint_dir, interval
    )


def run_concurrent_queries(
    start_fns: Sequence[Callable[[], StreamingQuery]], endless: bool
) -> None:
    """Run several queries concurrently, and raise if any of them fails.

    If `endless` is true, all queries are stopped as soon as one terminates. Otherwise each runs to
    completion, unless another fails.
    """
    queries: list[StreamingQuery] = []
    try:
        for start_query in start_fns:
            queries.append(start_query())
        running = queries
        while running and (not endless or len(running) == len(queries)):
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
