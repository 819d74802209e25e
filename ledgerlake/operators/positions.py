"""Positions and cash balances derived from the trade ledger."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lead, max_by, when

from ledgerlake.functions.money import to_cents, from_cents, zero_if_null
from ledgerlake.functions.sides import (
    buy_value_or_zero,
    cash_impact,
    has_valid_side,
    signed_shares,
    sell_value_or_zero,
)
from ledgerlake.operators.staging import TRADE_COLUMNS
from ledgerlake.toolkit.joins import skew_safe_join
from ledgerlake.toolkit.ordered import OrderedGroups

# Opening cash balance of every account.
STARTING_CASH = 50_000

POSITION_KEY = ("user_id", "ticker")

# Many accounts report only the trade date, so same-day trades are ordered deterministically, buys first.
LEDGER_ORDER = (
    "transaction_date",
    "ticker",
    "transaction_type",
    "shares_traded",
    "price_per_share",
    "trade_value",
)
_SHARE_ORDER = ("transaction_date", "transaction_type", "shares_traded")


def _position_deltas() -> dict[str, Column]:
    """Return per-trade position deltas. Amounts are in cents, which sum and shuffle faster than wide decimals."""
    return {
        "shares": signed_shares(),
        "cost": to_cents(buy_value_or_zero("trade_value")),
        "proceeds": to_cents(sell_value_or_zero("trade_value")),
    }


def _cumulative_columns() -> list[Column]:
    return [
        col("shares").alias("cumulative_shares"),
        from_cents(col("cost")).alias("cumulative_cost_basis"),
        from_cents(col("proceeds")).alias("cumulative_sell_proceeds"),
    ]


def running_positions(trades: DataFrame) -> DataFrame:
    """Compute cumulative shares, cost basis and sell proceeds after each trade. Sells never reduce the cost basis."""
    ledger = OrderedGroups.of(
        trades.select(*TRADE_COLUMNS), POSITION_KEY, LEDGER_ORDER
    ).running_sum(**_position_deltas())
    detail_columns = (
        "transaction_date",
        "transaction_type",
        "shares_traded",
        "trade_value",
    )
    return ledger.to_frame().select(
        *POSITION_KEY, *detail_columns, *_cumulative_columns()
    )


def compute_running_shares(trades: DataFrame) -> DataFrame:
    """Compute cumulative shares after each trade, without reading or shuffling the monetary columns."""
    ledger = OrderedGroups.of(
        trades.select(*POSITION_KEY, *_SHARE_ORDER), POSITION_KEY, _SHARE_ORDER
    )
    running_shares = ledger.running_sum(cumulative_shares=signed_shares()).to_frame()
    return running_shares.select(*POSITION_KEY, "transaction_date", "cumulative_shares")


def compute_running_shares_since(trades: DataFrame, since: dt.date) -> DataFrame:
    """Return the rows of `compute_running_shares` on or after `since`. Earlier trades are summed without sorting."""
    is_recent = col("transaction_date") >= since
    opening_balances = (
        trades.where(~is_recent)
        .groupBy(*POSITION_KEY)
        .agg(F.sum(signed_shares()).alias("opening"))
    )
    total_shares = coalesce(
        col("opening") + col("cumulative_shares"), "opening", "cumulative_shares"
    )
    recent = skew_safe_join(
        compute_running_shares(trades.where(is_recent)),
        opening_balances,
        POSITION_KEY,
        "left",
    )
    return recent.withColumn("cumulative_shares", total_shares).drop("opening")


def compute_end_of_day_positions(trades: DataFrame) -> DataFrame:
    """Compute each position's cumulative shares, cost basis and sell proceeds at the end of each day it was traded.

    Trades are aggregated per day first, so the window processes at most one row per calendar day.
    """
    deltas = _position_deltas()
    daily_deltas = trades.groupBy(*POSITION_KEY, "transaction_date").agg(
        *(F.sum(delta).alias(name) for name, delta in deltas.items())
    )
    cumulative_window = (
        Window.partitionBy(*POSITION_KEY)
        .orderBy("transaction_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = daily_deltas.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in deltas}
    )
    return totals.select(*POSITION_KEY, "transaction_date", *_cumulative_columns())


def compute_daily_positions(trades: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `compute_end_of_day_positions` with an additional `long_shares` column.

    `long_shares` is the sum of the day's positive `compute_running_shares` balances, or null if there are none.

    Requires one sort, and no shuffle if the trades are partitioned by a subset of `keys`. All trades for a position
    are processed by one task, so no position may be a hot key.
    """
    trade_window = Window.partitionBy(*keys).orderBy(*_SHARE_ORDER)
    cumulative_window = trade_window.rowsBetween(Window.unboundedPreceding, 0)
    totals = [
        F.sum(delta).over(cumulative_window).alias(name)
        for name, delta in _position_deltas().items()
    ]
    long_shares = when(col("shares") > 0, col("shares").cast("decimal(19,0)"))
    trade_date = col("transaction_date")
    return (
        trades.select(
            *keys,
            trade_date,
            *totals,
            lead(trade_date).over(trade_window).alias("next_day"),
        )
        .withColumn(
            "long_shares",
            F.sum(long_shares).over(Window.partitionBy(*keys, trade_date)),
        )
        .where(~trade_date.eqNullSafe(col("next_day")))
        .select(*keys, trade_date, *_cumulative_columns(), "long_shares")
    )


def compute_position_totals(trades: DataFrame) -> DataFrame:
    """Aggregate all trades into totals per position. Also supports streaming DataFrames."""
    return trades.groupBy(*POSITION_KEY).agg(
        count("*").alias("trade_count"),
        zero_if_null(F.sum(signed_shares())).alias("shares_held"),
        zero_if_null(F.sum(buy_value_or_zero("trade_value"))).alias("total_bought"),
        zero_if_null(F.sum(sell_value_or_zero("trade_value"))).alias("total_sold"),
        F.max("traded_at").alias("last_trade_at"),
    )


def cash_ledger(trades: DataFrame, starting_cash: int = STARTING_CASH) -> DataFrame:
    """Compute each user's cash balance after every trade, across all tickers. The balance can be negative."""
    ledger = OrderedGroups.of(trades.select(*TRADE_COLUMNS), ["user_id"], LEDGER_ORDER)
    return (
        ledger.running_sum(net_cash=cash_impact())
        .to_frame()
        .select(
            "user_id",
            "transaction_date",
            "ticker",
            "transaction_type",
            "shares_traded",
            cash_impact().alias("cash_impact"),
            (zero_if_null("net_cash") + starting_cash).alias("cash_balance"),
        )
    )


def find_oversold_episodes(trades: DataFrame) -> DataFrame:
    """Find runs of consecutive trade dates on which a position ended short. The fact tables exclude short positions."""
    date_window = Window.partitionBy(*POSITION_KEY).orderBy("transaction_date")
    is_short = col("cumulative_shares") < 0
    eod_positions = compute_end_of_day_positions(
        trades.where(has_valid_side())
    ).withColumns(
        {
            "episode": count_if(~is_short).over(
                date_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "next_date": lead("transaction_date").over(date_window),
        }
    )
    return (
        eod_positions.where(is_short)
        .groupBy(*POSITION_KEY, "episode")
        .agg(
            F.min("transaction_date").alias("start_date"),
            max_by("next_date", "transaction_date").alias("covered_date"),
            count("*").alias("traded_days"),
            (-F.min("cumulative_shares")).alias("max_short_shares"),
        )
        .drop("episode")
    )
