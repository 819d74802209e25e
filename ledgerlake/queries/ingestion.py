"""Ingestion queries that normalize, validate, export, load and publish vendor feeds and source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from ledgerlake.operators import audits
from ledgerlake.plans import exports, loading, nightly, routes
from ledgerlake.plans.models import PORTFOLIO_VALUE
from ledgerlake.queries.common import plain_numbers, read_bars
from ledgerlake.schemas import BARS, RECORD_SCHEMAS, TRADES, RecordSchema
from ledgerlake.sources import csv_files, feeds
from ledgerlake.sources.inputs import InputTables
from ledgerlake.sources.messages import decode_messages, payload_schema
from ledgerlake.sources.records import filter_accepted, conform_to_schema
from ledgerlake.sources.warehouse import Warehouse
from ledgerlake.toolkit.joins import union_all
from ledgerlake.toolkit.scratch import new_scratch_path


def _reload_and_read_raw(
    spark: SparkSession, data_dir: str, layout: RecordSchema
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    loading.reload_raw(
        warehouse, layout, InputTables(spark, data_dir).csv_lines(layout)
    )
    return loading.loaded_rows(warehouse, layout).select(*layout.columns)


def _publish_and_read_messages(
    spark: SparkSession, data_dir: str, layout: RecordSchema
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    topic = routes.get_folder_topics(warehouse)[layout]
    loading.publish_files(
        warehouse, layout, InputTables(spark, data_dir).csv_lines(layout), topic
    )
    decoded = topic.read(spark).withColumn(
        "fields", from_json("payload", payload_schema(layout))
    )
    return decoded.select(col("payload").alias("message"), "fields.*")


@plain_numbers
def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each vendor feed row to a bar in local wall-clock time."""
    return feeds.normalize_bars(InputTables(spark, data_dir).price_feed())


@plain_numbers
def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the bars from all readable feeds, before validation."""
    return feeds.union_feeds(InputTables(spark, data_dir).price_feed())


@plain_numbers
def conform_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast bars from the readable feeds to the raw table schema, dropping rows that do not conform."""
    return filter_accepted(
        conform_to_schema(
            feeds.union_feeds(InputTables(spark, data_dir).price_feed()), BARS
        )
    ).select(*BARS.columns)


@plain_numbers
def feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed downloads that pass validation to CSV, and read them back."""
    return exports.export_feeds(
        Warehouse.scratch(spark), InputTables(spark, data_dir).price_feed()
    )


@plain_numbers
def feed_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored closing prices that differ from a new, adjusted download."""
    downloaded_bars = feeds.normalize_bars(InputTables(spark, data_dir).price_feed())
    return audits.find_feed_restatements(downloaded_bars, read_bars(spark, data_dir))


@plain_numbers
def trade_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trades that pass validation to CSV, and read them back."""
    return exports.export_trades(
        Warehouse.scratch(spark), InputTables(spark, data_dir).raw(TRADES)
    )


@plain_numbers
def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all raw bars to CSV without validation, and read them back."""
    path = new_scratch_path(spark, "bars")
    csv_files.write_csv(
        InputTables(spark, data_dir).raw(BARS).select(*BARS.columns), path
    )
    return csv_files.read_csv(spark, path, BARS.schema)


@plain_numbers
def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadable records from the bar files, with file name and line number."""
    records = csv_files.parse_records(
        InputTables(spark, data_dir).csv_lines(BARS), BARS
    )
    return filter_accepted(records).select("file_name", "line_no", *BARS.columns)


@plain_numbers
def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header drift and rejected lines per source file."""
    inputs = InputTables(spark, data_dir)
    return union_all(
        csv_files.audit_csv_files(inputs.csv_lines(layout), layout)
        for layout in RECORD_SCHEMAS
    )


@plain_numbers
def reload_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw price table from the source files."""
    return _reload_and_read_raw(spark, data_dir, BARS)


@plain_numbers
def reload_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw trade table from the source files."""
    return _reload_and_read_raw(spark, data_dir, TRADES)


@plain_numbers
def publish_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bar files as JSON messages, and read them back."""
    return _publish_and_read_messages(spark, data_dir, BARS)


@plain_numbers
def publish_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trade files as JSON messages, and read them back."""
    return _publish_and_read_messages(spark, data_dir, TRADES)


@plain_numbers
def ingest_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the bars and trades, loading or rejecting each dataset as a whole."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return union_all(
        loading.validate_and_load(warehouse, layout, inputs.raw(layout)).results
        for layout in RECORD_SCHEMAS
    )


@plain_numbers
def batch_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trades from the source files against trades from the topic, by day."""
    inputs = InputTables(spark, data_dir)
    batch_trades = filter_accepted(
        csv_files.parse_records(inputs.csv_lines(TRADES), TRADES)
    )
    stream_trades = filter_accepted(
        decode_messages(inputs.topic(TRADES).read(spark), TRADES)
    )
    return audits.batch_stream_reconciliation(batch_trades, stream_trades)


@plain_numbers
def daily_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job on an empty warehouse and report each table's row count, control total and failed tests."""
    inputs = InputTables(spark, data_dir)
    sources = inputs.price_feed(), inputs.csv_lines(TRADES), inputs.watchlist()
    return nightly.run_nightly(Warehouse.scratch(spark), "initial", *sources).tables


@plain_numbers
def files_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source files through the topics and return the resulting portfolio values."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    lines = {layout: inputs.csv_lines(layout) for layout in RECORD_SCHEMAS}
    result = routes.files_to_marts(
        warehouse, lines, routes.get_folder_topics(warehouse), inputs.watchlist()
    )
    return result.models[PORTFOLIO_VALUE.name]
