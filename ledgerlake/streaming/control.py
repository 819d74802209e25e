"""Helpers for starting and stopping streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerlake.sources.warehouse import Table, Warehouse


def start(writer: DataStreamWriter, interval_seconds: float | None) -> StreamingQuery:
    """Trigger a micro-batch every `interval_seconds`; if None, process all available data and stop."""
    if interval_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{round(interval_seconds * 1000)} milliseconds"
    ).start()


def start_foreach_batch(
    warehouse: Warehouse,
    table: Table,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    interval_seconds: float | None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its ID. It must be idempotent, as failed batches are replayed."""
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", warehouse.progress_path(table)
    )
    return start(writer.foreachBatch(process_batch), interval_seconds)


def drain_queries(queries: Sequence[StreamingQuery]) -> None:
    """Process all available data, then stop the queries. A query failure is raised after all have stopped."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
