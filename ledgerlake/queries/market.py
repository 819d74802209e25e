"""Price series, signals and statistics per ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import bars, corporate_actions, market, peers, signals
from ledgerlake.queries.common import plain_numbers, read_bars
from ledgerlake.sources.inputs import InputTables


@plain_numbers
def last_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars for the last 50 trading days."""
    return bars.filter_last_trading_days(read_bars(spark, data_dir))


@plain_numbers
def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to monthly bars."""
    return bars.resample_monthly_bars(read_bars(spark, data_dir))


@plain_numbers
def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust daily closing prices for subsequent splits."""
    return corporate_actions.split_adjusted_closes(
        read_bars(spark, data_dir), InputTables(spark, data_dir).vendor_reports()
    )


@plain_numbers
def total_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily total return index, with dividends reinvested and splits applied."""
    return corporate_actions.total_returns(
        read_bars(spark, data_dir), InputTables(spark, data_dir).vendor_reports()
    )


@plain_numbers
def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50-bar moving average of the closing price."""
    return signals.compute_moving_average(read_bars(spark, data_dir))


@plain_numbers
def ma_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar BUY, SELL or HOLD relative to its moving average."""
    return signals.ma_signal(read_bars(spark, data_dir))


@plain_numbers
def ma_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each signal over the next five trading days."""
    return signals.backtest_ma_signal(read_bars(spark, data_dir))


@plain_numbers
def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-day and 26-day exponential moving averages and their spread."""
    return market.compute_exponential_averages(read_bars(spark, data_dir))


@plain_numbers
def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns and their annualized 20-day rolling volatility."""
    return market.compute_rolling_volatility(read_bars(spark, data_dir))


@plain_numbers
def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's largest peak-to-trough decline."""
    return market.compute_max_drawdown(read_bars(spark, data_dir))


@plain_numbers
def ticker_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta relative to the market."""
    return market.compute_ticker_beta(read_bars(spark, data_dir))


@plain_numbers
def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most correlated peers for each ticker."""
    return peers.correlated_peers(read_bars(spark, data_dir))
