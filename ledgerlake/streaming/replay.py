"""Replay historical data through a streaming job in ingestion order."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    floor,
    least,
    lit,
    unix_seconds,
)

from ledgerlake.functions.times import ntz_to_instant
from ledgerlake.sources.topics import stream_parquet
from ledgerlake.toolkit import files
from ledgerlake.toolkit.joins import broadcast_if_small, skew_safe_join, union_all
from ledgerlake.toolkit.scratch import truncate_lineage, new_scratch_path

BATCH_ROWS = 100_000_000

_MINUTE, _BATCH = "landing_minute", "replay_batch"


def replay(
    spark: SparkSession,
    paths: Sequence[str],
    batch_rows: int = BATCH_ROWS,
    min_batches: int = 3,
) -> Iterator[list[DataFrame]]:
    """Yield one stream per table each time a batch is added; run the job to completion after each yield.

    An archived table's files may be in any order, so they cannot simply be read a few at a time.
    The tables are copied once and split into batches in ingestion order, and the job resumes from its
    checkpoint for each. State size and recovery cost then scale with the batch rather than the full history.

    The target batch size is the smaller of `batch_rows` and the total row count divided by `min_batches`. A batch
    extends to the end of its last ingestion minute: rows with equal timestamps are unordered and must arrive together.
    """
    tables = [spark.read.parquet(path) for path in paths]
    ingestion_minute = floor(unix_seconds(ntz_to_instant(col("consumed_at"))) / 60)
    tables_with_minute = [
        table.withColumn(_MINUTE, ingestion_minute) for table in tables
    ]

    # There is at most one row per minute of history, which bounds the unpartitioned windows and the batch list.
    cumulative_window = Window.orderBy(_MINUTE)
    global_window = Window.partitionBy()
    batch_size = least(
        ceil(F.sum("count").over(global_window) / min_batches), lit(batch_rows)
    )
    batch_id_expr = floor(
        (F.sum("count").over(cumulative_window) - col("count")) / batch_size
    )
    minute_counts = (
        union_all(table.select(_MINUTE) for table in tables_with_minute)
        .groupBy(_MINUTE)
        .count()
    )
    schedule = truncate_lineage(
        minute_counts.select(_MINUTE, batch_id_expr.alias(_BATCH))
    )
    batch_ids = sorted(schedule.agg(collect_set(_BATCH)).first()[0])

    replay_dirs = [new_scratch_path(spark, "replay") for _ in tables]
    for table, replay_dir in zip(tables_with_minute, replay_dirs):
        batched_df = skew_safe_join(
            table, broadcast_if_small(schedule), [_MINUTE]
        ).drop(_MINUTE)
        batched_df.write.partitionBy(_BATCH).parquet(f"{replay_dir}/waiting")
        if not batch_ids:
            # Jobs create their tables in the first batch, so emit an empty one when there is no data.
            batched_df.drop(_BATCH).write.parquet(f"{replay_dir}/waiting/{_BATCH}=0")

    for batch_id in batch_ids or [0]:
        for replay_dir in replay_dirs:
            if files.exists(
                spark, pending_path := f"{replay_dir}/waiting/{_BATCH}={batch_id}"
            ):
                files.move(spark, pending_path, f"{replay_dir}/arrived-{batch_id}")
        yield [
            stream_parquet(spark, f"{replay_dir}/arrived-*", table.schema)
            for replay_dir, table in zip(replay_dirs, tables)
        ]
