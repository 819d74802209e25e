"""Queries that run the health monitors individually or as a combined report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import marts, monitors, staging
from ledgerlake.plans.models import refresh_models
from ledgerlake.plans.monitoring import compute_expected_row_counts, run_monitors
from ledgerlake.queries.common import plain_numbers, read_bars, read_raw, read_trades
from ledgerlake.schemas import BARS
from ledgerlake.sources.inputs import InputTables
from ledgerlake.sources.warehouse import Warehouse

# A fixed as-of date keeps these reports reproducible. Pass None to use the current date.
REPORT_DAY = dt.date(2025, 3, 2)


def _compute_portfolio_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.compute_recent_portfolio_values(
        read_trades(spark, data_dir), read_bars(spark, data_dir)
    )


@plain_numbers
def monitoring_report(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = REPORT_DAY
) -> DataFrame:
    """Build the models, run all seven monitors and count the issues found."""
    warehouse = Warehouse.scratch(spark)
    refresh_models(warehouse, read_raw(spark, data_dir))
    return run_monitors(
        warehouse, InputTables(spark, data_dir).watchlist(), as_of
    ).summary


@plain_numbers
def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each monitored model."""
    return compute_expected_row_counts(
        read_trades(spark, data_dir), read_bars(spark, data_dir)
    )


@plain_numbers
def data_freshness(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = REPORT_DAY
) -> DataFrame:
    """Report the age of each ticker's latest bar."""
    return monitors.check_data_freshness(read_bars(spark, data_dir), as_of)


@plain_numbers
def ticker_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each watchlist ticker has a bar."""
    return monitors.check_ticker_presence(
        read_bars(spark, data_dir), InputTables(spark, data_dir).watchlist()
    )


@plain_numbers
def daily_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's price change from the previous bar."""
    return monitors.daily_price_change(read_bars(spark, data_dir))


@plain_numbers
def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price changes of more than 20 percent, largest first."""
    return monitors.find_price_anomalies(read_bars(spark, data_dir))


@plain_numbers
def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged bars for the latest date."""
    return monitors.get_latest_snapshot(
        staging.stage_prices(InputTables(spark, data_dir).raw(BARS)), "price_date"
    )


@plain_numbers
def portfolio_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by portfolio value on the latest valuation date."""
    return monitors.portfolio_rank(_compute_portfolio_values(spark, data_dir))


@plain_numbers
def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five users by portfolio value on the latest valuation date."""
    return monitors.top_users(_compute_portfolio_values(spark, data_dir))


@plain_numbers
def incomplete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most recent days on which too few tickers have a bar."""
    return monitors.find_incomplete_days(read_bars(spark, data_dir))


@plain_numbers
def trade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trade counts, values and sizes by side."""
    return monitors.summarize_trades(read_trades(spark, data_dir))
