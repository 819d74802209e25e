"""Topics of unkeyed messages, backed by Kafka or by a directory of Parquet files.

With either backend, subscribers read (partition_no, msg_offset, sent_at, payload) from the earliest offset.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from ledgerlake.functions.times import instant_to_utc_ntz, utc_now
from ledgerlake.toolkit import files

MESSAGE_SCHEMA = (
    "partition_no long, msg_offset long, sent_at timestamp_ntz, payload string"
)

# Number of low bits in which monotonically_increasing_id stores the row number within a partition.
_ROW_NUMBER_BITS = 33

# Bytes of a folder topic to split into a subscriber's segments between checkpoints.
_BYTES_PER_SPLIT = 2**33


@dataclass(frozen=True)
class Subscription:
    """A message stream and the upstream writers (`feeders`) that the subscriber must start to populate it."""

    messages: DataFrame
    feeders: Sequence[DataStreamWriter] = ()


class Topic(Protocol):
    def publish(self, payloads: DataFrame) -> int:
        """Publish the `payload` column, block until all messages are stored, and return the message count."""

    def subscribe(
        self, spark: SparkSession, max_messages: int, work_path: str
    ) -> Subscription:
        """Subscribe with at most `max_messages` per micro-batch. `work_path` is permanently reserved for this subscriber."""


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str, **rate_limits: int
) -> DataFrame:
    """Read a Parquet file or directory as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).options(**rate_limits)
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file's path as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic. `publish` writes at most `segment_messages` per file; other producers may exceed that."""

    path: str
    segment_messages: int = 100_000

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def subscribe(
        self, spark: SparkSession, max_messages: int, work_path: str
    ) -> Subscription:
        """Subscribe by splitting the topic into segments that fit `max_messages`, since micro-batches read whole files."""
        segment_size = min(max_messages, self.segment_messages)
        segments_path = files.make_folder(spark, f"{work_path}/segments")
        segment_writer = stream_parquet(
            spark, self.path, MESSAGE_SCHEMA, maxBytesPerTrigger=_BYTES_PER_SPLIT
        ).writeStream
        segment_writer = segment_writer.options(
            path=segments_path,
            checkpointLocation=f"{work_path}/progress",
            maxRecordsPerFile=segment_size,
        )
        messages = stream_parquet(
            spark,
            segments_path,
            MESSAGE_SCHEMA,
            maxFilesPerTrigger=max_messages // segment_size,
        )
        return Subscription(messages, [segment_writer.format("parquet")])

    def publish(self, payloads: DataFrame) -> int:
        observation = Observation()
        partition_row_number = monotonically_increasing_id() % 2**_ROW_NUMBER_BITS
        messages = payloads.observe(observation, count("*").alias("messages")).select(
            spark_partition_id().cast("long").alias("partition_no"),
            (partition_row_number + self._next_offset(payloads.sparkSession)).alias(
                "msg_offset"
            ),
            utc_now().alias("sent_at"),
            "payload",
        )
        messages.write.option("maxRecordsPerFile", self.segment_messages).mode(
            "append"
        ).parquet(self.path)
        return observation.get["messages"]

    def _next_offset(self, spark: SparkSession) -> int:
        last_offset = (
            self.read(spark).agg(F.max("msg_offset")).first()[0]
            if files.exists(spark, self.path)
            else None
        )
        return 0 if last_offset is None else last_offset + 1


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once writes (task retries may send duplicates). Requires the spark-sql-kafka package."""

    bootstrap_servers: str
    name: str

    def subscribe(
        self, spark: SparkSession, max_messages: int, work_path: str
    ) -> Subscription:
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": max_messages,
            # Split a hot partition's offset range across multiple tasks.
            "minPartitions": spark.sparkContext.defaultParallelism,
        }
        return Subscription(
            from_kafka_records(
                spark.readStream.format("kafka").options(**options).load()
            )
        )

    def publish(self, payloads: DataFrame) -> int:
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": 3,
        }
        payloads.select(col("payload").alias("value")).write.format("kafka").options(
            **options
        ).save()
        return payloads.count()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka source columns to the message schema."""
    return records.select(
        col("partition").cast("long").alias("partition_no"),
        col("offset").alias("msg_offset"),
        instant_to_utc_ntz(col("timestamp")).alias("sent_at"),
        col("value").cast("string").alias("payload"),
    )
