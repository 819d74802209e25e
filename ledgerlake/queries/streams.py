"""Streaming queries, each run until all available input has been processed."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.plans import routes
from ledgerlake.plans.models import USER_PNL
from ledgerlake.queries.common import plain_numbers, read_raw
from ledgerlake.schemas import BARS, RECORD_SCHEMAS, TRADES, RecordSchema
from ledgerlake.sources.inputs import InputTables
from ledgerlake.sources.warehouse import Warehouse
from ledgerlake.streaming import aggregates, landing, marking, merges
from ledgerlake.streaming.control import drain_queries
from ledgerlake.streaming.replay import BATCH_ROWS, replay
from ledgerlake.toolkit.joins import union_all


def _replay_into_warehouse(
    spark: SparkSession,
    data_dir: str,
    batch_rows: int,
    start: Callable[..., StreamingQuery | list[StreamingQuery]],
    *layouts: RecordSchema,
) -> Warehouse:
    """Replay the raw tables through a streaming job into a new warehouse, in ingestion order and in bounded batches."""
    warehouse = Warehouse.scratch(spark)
    for streams in replay(
        spark,
        [InputTables(spark, data_dir).raw_path(layout) for layout in layouts],
        batch_rows,
    ):
        queries = start(warehouse, *streams)
        drain_queries(queries if isinstance(queries, list) else [queries])
    return warehouse


def _land_messages(
    spark: SparkSession, data_dir: str, *layouts: RecordSchema
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    drain_queries(
        landing.start_consumers(
            warehouse,
            {layout: InputTables(spark, data_dir).topic(layout) for layout in layouts},
        )
    )
    return warehouse


def _land_and_read_rows(
    spark: SparkSession, data_dir: str, layout: RecordSchema
) -> DataFrame:
    landed_df = landing.landed_rows(_land_messages(spark, data_dir, layout), layout)
    return landed_df.select("partition_no", "msg_offset", *layout.columns)


@plain_numbers
def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the price topic from the earliest offset and return each message's send time and decoded fields."""
    messages = _land_messages(spark, data_dir, BARS).read(landing.landing_table(BARS))
    return messages.select(
        "partition_no", "msg_offset", "sent_at", "reason", *BARS.columns
    )


@plain_numbers
def stream_land_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the price topic as typed rows."""
    return _land_and_read_rows(spark, data_dir, BARS)


@plain_numbers
def stream_land_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trade topic as typed rows."""
    return _land_and_read_rows(spark, data_dir, TRADES)


@plain_numbers
def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-letter messages from both topics with their rejection reasons."""
    warehouse = _land_messages(spark, data_dir, *RECORD_SCHEMAS)
    return union_all(
        landing.read_dead_letters(warehouse, layout) for layout in RECORD_SCHEMAS
    )


@plain_numbers
def stream_ingest_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both consumers concurrently and summarize the message counts."""
    warehouse = _land_messages(spark, data_dir, *RECORD_SCHEMAS)
    return union_all(
        landing.summarize_landing(warehouse, layout) for layout in RECORD_SCHEMAS
    )


@plain_numbers
def stream_micro_batches(
    spark: SparkSession, data_dir: str, batches: int = 4
) -> DataFrame:
    """Ingest the trade topic in timed micro-batches (by default a quarter each) and summarize the message counts."""
    warehouse = Warehouse.scratch(spark)
    topic = InputTables(spark, data_dir).topic(TRADES)
    max_messages = min(
        topic.read(spark).count() // batches + 1, landing.MAX_BATCH_MESSAGES
    )
    drain_queries(
        landing.start_consumers(
            warehouse, {TRADES: topic}, max_messages, interval_seconds=0.1
        )
    )
    return landing.summarize_landing(warehouse, TRADES)


@plain_numbers
def stream_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both topics and build the profit and loss mart."""
    topics = {
        layout: InputTables(spark, data_dir).topic(layout) for layout in RECORD_SCHEMAS
    }
    return routes.stream_to_marts(Warehouse.scratch(spark), topics)[USER_PNL.name]


@plain_numbers
def stream_dedup_trades(
    spark: SparkSession, data_dir: str, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Deduplicate the trade stream, regardless of how late a duplicate arrives."""
    warehouse = _replay_into_warehouse(
        spark, data_dir, batch_rows, merges.start_deduplicating_trades, TRADES
    )
    return warehouse.read(merges.DISTINCT_TRADES)


@plain_numbers
def stream_upsert_bars(
    spark: SparkSession, data_dir: str, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Upsert streamed bars and return the current bar for each ticker and day."""
    return _replay_into_warehouse(
        spark, data_dir, batch_rows, merges.start_upserting_bars, BARS
    ).read(merges.CURRENT_BARS)


@plain_numbers
def stream_price_alerts(
    spark: SparkSession, data_dir: str, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Emit an alert whenever the latest close moves by more than 20 percent."""
    return _replay_into_warehouse(
        spark, data_dir, batch_rows, merges.start_price_alerts, BARS
    ).read(merges.PRICE_ALERTS)


@plain_numbers
def stream_positions(
    spark: SparkSession, data_dir: str, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Return the live position and cash totals per user and ticker."""
    warehouse = _replay_into_warehouse(
        spark, data_dir, batch_rows, aggregates.start_positions, TRADES
    )
    return aggregates.LIVE_POSITIONS.read(warehouse)


@plain_numbers
def stream_trade_windows(
    spark: SparkSession, data_dir: str, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Aggregate trades per ticker in hourly tumbling windows, dropping trades that arrive too late."""
    return aggregates.trade_windows(
        _replay_into_warehouse(
            spark, data_dir, batch_rows, aggregates.start_trade_windows, TRADES
        )
    )


@plain_numbers
def stream_trade_bar_join(
    spark: SparkSession, data_dir: str, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Mark each streamed trade to market by joining it to the streamed bars for the same day."""
    start = partial(
        marking.start_marking_trades,
        hot=marking.find_hot_tickers(read_raw(spark, data_dir)),
    )
    return _replay_into_warehouse(
        spark, data_dir, batch_rows, start, TRADES, BARS
    ).read(marking.MARKED_TRADES)
