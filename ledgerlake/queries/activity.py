"""Trading activity queries: aggregates, sketches and graph analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import activity, copy_trading, rotation
from ledgerlake.queries.common import plain_numbers, read_bars, read_trades
from ledgerlake.sources.warehouse import Table, Warehouse

TRADER_SKETCHES = Table("marts", "trader_sketches")


@plain_numbers
def ticker_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net buying and volume-weighted average price per ticker and day."""
    return activity.ticker_daily_flow(
        read_trades(spark, data_dir), read_bars(spark, data_dir)
    )


@plain_numbers
def trade_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades by month and ticker, with subtotals."""
    return activity.trade_rollup(read_trades(spark, data_dir))


@plain_numbers
def trader_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trader retention by monthly cohort."""
    return activity.trader_retention(read_trades(spark, data_dir))


@plain_numbers
def approx_active_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a user sketch per month and ticker, then estimate distinct users at every grain from the sketches."""
    warehouse = Warehouse.scratch(spark)
    warehouse.overwrite(
        TRADER_SKETCHES, activity.trader_sketches(read_trades(spark, data_dir))
    )
    return activity.approx_active_traders(warehouse.read(TRADER_SKETCHES))


@plain_numbers
def approx_trade_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of trade value per ticker and side."""
    return activity.approx_trade_value_quantiles(read_trades(spark, data_dir))


@plain_numbers
def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which users, tickers and positions account for the most trades."""
    return activity.approx_heavy_hitters(read_trades(spark, data_dir))


@plain_numbers
def copy_trading_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that repeatedly make identical purchases."""
    return copy_trading.copy_trading_groups(read_trades(spark, data_dir))


@plain_numbers
def ticker_rotation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by where users reinvest after a sale."""
    return rotation.rank_tickers_by_rotation(read_trades(spark, data_dir))
