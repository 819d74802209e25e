"""Command-line interface with one subcommand per job. Exits with status 1 if a check or step fails."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import signal
import threading
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.suites import DEFAULT_ROW_BOUNDS, RowBounds
from ledgerlake.plans import (
    exports,
    loading,
    models,
    monitoring,
    nightly,
    restatement,
    routes,
    validation,
)
from ledgerlake.queries.catalog import get_all_queries
from ledgerlake.schemas import BARS, RECORD_SCHEMAS, TRADES, RecordSchema
from ledgerlake.sources.csv_files import read_lines
from ledgerlake.sources.topics import KafkaTopic, Topic
from ledgerlake.sources.warehouse import Warehouse
from ledgerlake.streaming import landing
from ledgerlake.streaming.control import drain_queries
from ledgerlake.toolkit.session import build_session

log = logging.getLogger("ledgerlake")

_EXPECTED_FAILURES = (
    validation.ValidationFailed,
    models.BuildFailed,
    nightly.StepFailed,
    exports.NoReadableFeed,
    FileNotFoundError,
)


def _file_paths(args: Namespace) -> dict[RecordSchema, str]:
    return {BARS: args.price_files, TRADES: args.trade_files}


def _read_input_lines(
    spark: SparkSession, args: Namespace
) -> dict[RecordSchema, DataFrame]:
    return {
        schema: read_lines(spark, path) for schema, path in _file_paths(args).items()
    }


def _row_bounds(args: Namespace) -> RowBounds:
    return {BARS: tuple(args.price_rows), TRADES: tuple(args.trade_rows)}


def _topics(warehouse: Warehouse, args: Namespace) -> dict[RecordSchema, Topic]:
    if args.kafka:
        return {
            schema: KafkaTopic(args.kafka, schema.name) for schema in RECORD_SCHEMAS
        }
    return routes.get_folder_topics(warehouse)


def _read_raw_tables(
    warehouse: Warehouse, args: Namespace
) -> dict[RecordSchema, DataFrame]:
    read_rows = landing.landed_rows if args.source == "landed" else loading.loaded_rows
    return {schema: read_rows(warehouse, schema) for schema in RECORD_SCHEMAS}


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data folder."""
    result = get_all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _export_feeds(spark: SparkSession, args: Namespace) -> None:
    """Validate vendor feeds and export them as CSV."""
    warehouse = Warehouse(spark, args.warehouse)
    exports.export_feeds(warehouse, spark.read.parquet(args.feed))
    warehouse.read(exports.DOWNLOAD_REPORT).show(truncate=30)


def _validate_files(spark: SparkSession, args: Namespace) -> None:
    """Run the source checks on input CSV files."""
    lines = {}
    for schema, path in _file_paths(args).items():
        try:
            lines[schema] = read_lines(spark, path)
        except FileNotFoundError as error:
            log.error("%s", error)
    warehouse = Warehouse(spark, args.warehouse)
    watchlist = spark.read.parquet(args.watchlist)
    validation.validate_sources(
        warehouse, lines, watchlist, _row_bounds(args)
    ).raise_on_failure()


def _load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite both raw tables from input CSV files."""
    for schema, lines in _read_input_lines(spark, args).items():
        loading.reload_raw(Warehouse(spark, args.warehouse), schema, lines)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish input CSV records as JSON messages."""
    warehouse = Warehouse(spark, args.warehouse)
    for schema, lines in _read_input_lines(spark, args).items():
        loading.publish_files(
            warehouse, schema, lines, _topics(warehouse, args)[schema]
        )


def _consume(spark: SparkSession, args: Namespace) -> None:
    """Ingest both topics into the raw layer."""
    warehouse = Warehouse(spark, args.warehouse)
    topics = _topics(warehouse, args)
    if args.interval is None:
        drain_queries(landing.start_consumers(warehouse, topics, args.max_messages))
    else:
        stop_requested = threading.Event()
        for stop_signal in (signal.SIGINT, signal.SIGTERM):
            signal.signal(stop_signal, lambda *_: stop_requested.set())
        landing.consume_until(
            stop_requested, warehouse, topics, args.max_messages, args.interval
        )
    for schema in RECORD_SCHEMAS:
        landing.summarize_landing(warehouse, schema).show(truncate=False)


def _build(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load the staging tables and rebuild the marts."""
    warehouse = Warehouse(spark, args.warehouse)
    raw_dfs = _read_raw_tables(warehouse, args)
    tables = models.refresh_models(
        warehouse,
        raw_dfs,
        full_refresh=args.full_refresh,
        lookback_days=args.lookback_days,
    )
    models.compute_control_totals(tables).show(truncate=False)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Backfill staging dates that are missing late-arriving or corrected rows, and rebuild the marts."""
    warehouse = Warehouse(spark, args.warehouse)
    for schema, raw_df in _read_raw_tables(warehouse, args).items():
        model = models.STAGING[schema]
        log.info(
            "Repaired %d days of %s",
            models.repair_staging(warehouse, model, raw_df).count(),
            model.name,
        )
    models.rebuild_marts(warehouse)


def _restate(spark: SparkSession, args: Namespace) -> None:
    """Restate the live portfolio values from newly ingested rows and log every change."""
    warehouse = Warehouse(spark, args.warehouse)
    landed_dfs = {
        schema: landing.landed_rows(warehouse, schema) for schema in RECORD_SCHEMAS
    }
    restatement.restate_portfolio_value(warehouse, landed_dfs).groupBy(
        "run_no", "change_type"
    ).count().show()


def _test_models(spark: SparkSession, args: Namespace) -> None:
    """Run data tests on the stored staging tables and marts, and save the failing rows."""
    warehouse = Warehouse(spark, args.warehouse)
    watchlist = spark.read.parquet(args.watchlist)
    report = validation.validate_models(warehouse, watchlist)
    validation.store_failing_rows(warehouse, watchlist)
    report.raise_on_failure()


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Run the health monitors on the stored models."""
    warehouse = Warehouse(spark, args.warehouse)
    watchlist = spark.read.parquet(args.watchlist)
    monitoring.run_monitors(
        warehouse, watchlist, args.as_of, args.expected_tickers
    ).summary.show(truncate=False)


def _nightly(spark: SparkSession, args: Namespace) -> None:
    """Export the feeds, reload the raw tables, build the models and test them."""
    sources = (
        spark.read.parquet(args.feed),
        read_lines(spark, args.trade_files),
        spark.read.parquet(args.watchlist),
    )
    run = nightly.run_nightly(Warehouse(spark, args.warehouse), args.run_id, *sources)
    run.tables.show(truncate=False)
    run.tests.raise_on_failure()


def _run_files_to_marts(spark: SparkSession, args: Namespace) -> None:
    """Validate, publish and ingest input CSV files, then build and test the models."""
    warehouse = Warehouse(spark, args.warehouse)
    watchlist = spark.read.parquet(args.watchlist)
    lines = _read_input_lines(spark, args)
    topics = _topics(warehouse, args)
    result = routes.files_to_marts(
        warehouse, lines, topics, watchlist, _row_bounds(args)
    )
    models.compute_control_totals(result.models).show(truncate=False)
    result.source_checks.raise_on_failure()
    result.model_tests.raise_on_failure()


def _option_specs() -> dict[str, dict]:
    def path_option(description: str) -> dict:
        return {"required": True, "metavar": "PATH", "help": description}

    def row_bounds_option(schema: RecordSchema) -> dict:
        bounds = DEFAULT_ROW_BOUNDS[schema]
        return {
            "type": int,
            "nargs": 2,
            "metavar": ("MIN", "MAX"),
            "default": bounds,
            "help": f"default: {bounds}",
        }

    today = dt.datetime.now(dt.timezone.utc).date().isoformat()
    return {
        "name": {
            "choices": list(get_all_queries()),
            "metavar": "NAME",
            "help": "see the list command",
        },
        "--data": path_option("folder of input tables"),
        "--output": {
            "metavar": "PATH",
            "help": "write Parquet here instead of printing the first rows",
        },
        "--warehouse": path_option("root folder of the warehouse"),
        "--feed": path_option("Parquet table of vendor responses"),
        "--watchlist": path_option("Parquet table of the expected tickers"),
        "--price-files": path_option("CSV file or folder of bars"),
        "--trade-files": path_option("CSV file or folder of trades"),
        "--price-rows": row_bounds_option(BARS),
        "--trade-rows": row_bounds_option(TRADES),
        "--kafka": {
            "metavar": "SERVERS",
            "help": "bootstrap servers; default: folder topics in the warehouse",
        },
        "--max-messages": {
            "type": int,
            "default": landing.MAX_BATCH_MESSAGES,
            "help": "per micro-batch",
        },
        "--interval": {
            "type": float,
            "metavar": "SECONDS",
            "help": "keep running until stopped by a signal",
        },
        "--source": {
            "choices": ["loaded", "landed"],
            "default": "loaded",
            "help": "which raw tables to build on",
        },
        "--full-refresh": {
            "action": "store_true",
            "help": "rebuild staging from scratch",
        },
        "--lookback-days": {
            "type": int,
            "default": 0,
            "help": "stored days to stage again",
        },
        "--as-of": {
            "type": dt.date.fromisoformat,
            "metavar": "DAY",
            "help": "default: today",
        },
        "--expected-tickers": {
            "type": int,
            "default": 5,
            "help": "how many make a day complete",
        },
        "--run-id": {
            "default": today,
            "help": "repeat an id to continue that run; default: today",
        },
    }


_FILE_OPTIONS = ("--price-files", "--trade-files")
_SOURCE_CHECK_OPTIONS = (*_FILE_OPTIONS, "--watchlist", "--price-rows", "--trade-rows")
_COMMANDS = {
    "query": (_run_query, ["name", "--data", "--output"]),
    "export-feeds": (_export_feeds, ["--warehouse", "--feed"]),
    "validate-files": (_validate_files, ["--warehouse", *_SOURCE_CHECK_OPTIONS]),
    "load": (_load, ["--warehouse", *_FILE_OPTIONS]),
    "publish": (_publish, ["--warehouse", *_FILE_OPTIONS, "--kafka"]),
    "consume": (_consume, ["--warehouse", "--kafka", "--max-messages", "--interval"]),
    "build": (_build, ["--warehouse", "--source", "--full-refresh", "--lookback-days"]),
    "repair": (_repair, ["--warehouse", "--source"]),
    "restate": (_restate, ["--warehouse"]),
    "test-models": (_test_models, ["--warehouse", "--watchlist"]),
    "monitor": (
        _monitor,
        ["--warehouse", "--watchlist", "--as-of", "--expected-tickers"],
    ),
    "nightly": (
        _nightly,
        ["--warehouse", "--feed", "--trade-files", "--watchlist", "--run-id"],
    ),
    "files-to-marts": (
        _run_files_to_marts,
        ["--warehouse", *_SOURCE_CHECK_OPTIONS, "--kafka"],
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerlake", description="Stock price and portfolio analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    options = _option_specs()
    for name, (job, flags) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for flag in flags:
            subparser.add_argument(flag, **options[flag])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:30}{query.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.job(SparkSession.getActiveSession() or build_session(), args)
    except _EXPECTED_FAILURES as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    return 0
