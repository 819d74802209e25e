"""Positions, cash, holdings, gains, returns and risk per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import (
    accounting,
    corporate_actions,
    holdings,
    marts,
    performance,
    positions,
    signals,
)
from ledgerlake.queries.common import plain_numbers, read_bars, read_trades
from ledgerlake.sources.inputs import InputTables


@plain_numbers
def running_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares held after each trade."""
    return positions.compute_running_shares(read_trades(spark, data_dir))


@plain_numbers
def running_cost_and_proceeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative cost basis and sale proceeds after each trade."""
    ledger = positions.running_positions(read_trades(spark, data_dir))
    return ledger.select(
        *positions.POSITION_KEY,
        "transaction_date",
        "cumulative_cost_basis",
        "cumulative_sell_proceeds",
    )


@plain_numbers
def running_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares held, cumulative cost basis and cumulative sale proceeds after each trade."""
    return positions.running_positions(read_trades(spark, data_dir))


@plain_numbers
def end_of_day_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an end-of-day snapshot of each position for every day it was traded."""
    return positions.compute_end_of_day_positions(read_trades(spark, data_dir))


@plain_numbers
def position_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value the position after each trade at that day's closing price."""
    return marts.compute_position_values(
        read_trades(spark, data_dir), read_bars(spark, data_dir)
    )


@plain_numbers
def cash_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's cash balance after every trade."""
    return positions.cash_ledger(read_trades(spark, data_dir))


@plain_numbers
def oversold_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a user had sold more shares than they held."""
    return positions.find_oversold_episodes(read_trades(spark, data_dir))


@plain_numbers
def trade_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each trade against the strategy's signal, funding and size rules."""
    return signals.trade_rule_audit(
        read_trades(spark, data_dir), read_bars(spark, data_dir)
    )


@plain_numbers
def current_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open positions valued at the latest closing price, with their portfolio weights."""
    return holdings.compute_current_holdings(
        read_trades(spark, data_dir), read_bars(spark, data_dir)
    )


@plain_numbers
def carried_portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's portfolio value on every trading day, forward-filling their holdings."""
    return holdings.carried_portfolio_value(
        read_trades(spark, data_dir), read_bars(spark, data_dir)
    )


@plain_numbers
def monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an account statement per user and month."""
    return holdings.monthly_statements(
        read_trades(spark, data_dir), read_bars(spark, data_dir)
    )


@plain_numbers
def pnl_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most profitable users per ticker."""
    return holdings.pnl_leaderboard(
        read_trades(spark, data_dir), read_bars(spark, data_dir)
    )


@plain_numbers
def fifo_realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized gains by matching sales to purchases in FIFO order."""
    return accounting.fifo_realized_gains(read_trades(spark, data_dir))


@plain_numbers
def wash_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales at a loss with other purchases of the same ticker within 30 days."""
    return accounting.wash_sales(read_trades(spark, data_dir))


@plain_numbers
def average_cost_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position using average-cost accounting."""
    return accounting.average_cost_positions(read_trades(spark, data_dir))


@plain_numbers
def dividend_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holder's income from each vendor-reported dividend."""
    return corporate_actions.dividend_income(
        read_trades(spark, data_dir), InputTables(spark, data_dir).vendor_reports()
    )


@plain_numbers
def money_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's annualized money-weighted return."""
    return performance.money_weighted_return(
        read_trades(spark, data_dir), read_bars(spark, data_dir)
    )


@plain_numbers
def portfolio_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's one-day 95% value at risk (VaR)."""
    return performance.portfolio_value_at_risk(
        read_trades(spark, data_dir), read_bars(spark, data_dir)
    )
