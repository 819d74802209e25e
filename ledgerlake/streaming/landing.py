"""Consumers that append topic messages to the raw layer as typed rows.

Each topic has one landing table, with monthly partitions for accepted rows and a dead-letter partition
holding rejection reasons and payloads. A single sink commits both, so every message ends up in exactly
one partition even after a failure. Ingestion is stateless and needs no shuffle.
"""

from __future__ import annotations

import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.times import utc_now
from ledgerlake.schemas import RecordSchema
from ledgerlake.sources.messages import decode_messages
from ledgerlake.sources.topics import Subscription, Topic
from ledgerlake.sources.warehouse import (
    Partitioning,
    Table,
    Warehouse,
    partition_by_month,
)
from ledgerlake.streaming.control import drain_queries, start
from ledgerlake.toolkit.session import run_concurrently

MAX_BATCH_MESSAGES = 10_000_000

_REJECTED_PARTITION = -1
_LANDING_PARTITIONING = Partitioning(
    "month",
    f"IF(reason IS NULL, {partition_by_month('day').expression}, {_REJECTED_PARTITION})",
)


def landing_table(record_schema: RecordSchema) -> Table:
    return Table("raw", f"landed_{record_schema.name}", _LANDING_PARTITIONING)


def subscribe(
    warehouse: Warehouse, record_schema: RecordSchema, topic: Topic, max_messages: int
) -> Subscription:
    """Subscribe the warehouse to a topic and run the subscription's feeder queries until they have caught up."""
    subscription = topic.subscribe(
        warehouse.spark,
        max_messages,
        f"{warehouse.root}/subscriptions/{record_schema.name}",
    )
    drain_queries(
        [start(feeder, interval_seconds=None) for feeder in subscription.feeders]
    )
    return subscription


def start_landing(
    warehouse: Warehouse,
    layout: RecordSchema,
    messages: DataFrame,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Append decoded messages to the landing table with a `consumed_at` timestamp, resuming from its checkpoint."""
    dead_letter_payload = when(col("reason").isNotNull(), col("payload"))
    decoded_df = decode_messages(messages, layout).drop("texts")
    landing_df = decoded_df.withColumns(
        {
            "payload": dead_letter_payload,
            "day": col("date").cast("date"),
            "consumed_at": utc_now(),
        }
    )
    return start(
        warehouse.append_stream(landing_table(layout), landing_df), interval_seconds
    )


def start_consumers(
    warehouse: Warehouse,
    topics: Mapping[RecordSchema, Topic],
    max_messages: int = MAX_BATCH_MESSAGES,
    interval_seconds: float | None = None,
) -> list[StreamingQuery]:
    """Start one consumer per topic, each with its own checkpoint and at most `max_messages` per batch."""

    def start_consumer(layout: RecordSchema) -> list[StreamingQuery]:
        subscription = subscribe(warehouse, layout, topics[layout], max_messages)
        feeder_queries = [
            start(feeder, interval_seconds)
            for feeder in subscription.feeders
            if interval_seconds is not None
        ]
        return [
            *feeder_queries,
            start_landing(warehouse, layout, subscription.messages, interval_seconds),
        ]

    return [
        query
        for queries in run_concurrently(warehouse.spark, start_consumer, topics)
        for query in queries
    ]


def consume_until(
    stop_requested: threading.Event,
    warehouse: Warehouse,
    topics: Mapping[RecordSchema, Topic],
    max_messages: int = MAX_BATCH_MESSAGES,
    interval_seconds: float = 5,
) -> None:
    """Run the consumers until a stop is requested, then ingest the remaining backlog and return.

    The final pass is a separate catch-up run, because a live query would never finish draining a busy topic.
    It also replays any batch interrupted by the stop. A consumer failure stops the others and is re-raised.
    """
    consumers = start_consumers(warehouse, topics, max_messages, interval_seconds)
    try:
        while not stop_requested.wait(timeout=0.2):
            for consumer in consumers:
                if error := consumer.exception():
                    raise error
    finally:
        for consumer in consumers:
            consumer.stop()
    drain_queries(start_consumers(warehouse, topics, max_messages))


def landed_rows(warehouse: Warehouse, layout: RecordSchema) -> DataFrame:
    """Read a topic's accepted messages, including their topic partition, offset, `day` and `month`."""
    landing_df = warehouse.read_partitioned(landing_table(layout))
    return landing_df.where(col("month") != _REJECTED_PARTITION).drop(
        "payload", "reason", "field_name"
    )


def read_dead_letters(warehouse: Warehouse, layout: RecordSchema) -> DataFrame:
    """Read a topic's rejected messages with their original payload and rejection reason."""
    landing_df = warehouse.read_partitioned(landing_table(layout))
    return landing_df.where(col("month") == _REJECTED_PARTITION).select(
        lit(layout.name).alias("topic"),
        "partition_no",
        "msg_offset",
        "reason",
        "field_name",
        "payload",
    )


def summarize_landing(warehouse: Warehouse, layout: RecordSchema) -> DataFrame:
    """Return accepted and rejected counts, the offset range and the latest accepted date per topic partition."""
    is_accepted = col("reason").isNull()
    return (
        warehouse.read(landing_table(layout))
        .groupBy(lit(layout.name).alias("topic"), "partition_no")
        .agg(
            count_if(is_accepted).alias("landed_rows"),
            count_if(~is_accepted).alias("rejected_rows"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.max(when(is_accepted, col("date"))).cast("date").alias("latest_day"),
        )
    )
