"""Shared helpers for running streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lessontally.scratch import scratch_scope


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of ``stream`` to ``process_batch``.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the query keeps running; otherwise it
    processes the available input and terminates. On restart, Spark replays an unfinished batch with the
    same id, so ``process_batch`` must be idempotent. Any scratch data it materializes is deleted when the
    batch ends.
    """

    def process_in_scratch_scope(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            process_batch(batch, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_in_scratch_scope).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).start()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
