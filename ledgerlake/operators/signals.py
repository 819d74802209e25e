"""Signal generation, backtesting and trade rule auditing for the moving-average strategy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lag, lead, least, lit, when

from ledgerlake.functions.money import (
    to_cents,
    growth_factor,
    zero_if_null,
    rounded_ratio,
)
from ledgerlake.functions.sides import (
    BUY,
    SELL,
    cash_impact,
    has_valid_side,
    is_buy,
    is_sell,
    notional,
    signed_shares,
)
from ledgerlake.operators.bars import (
    TICKER_DAY_KEY,
    ticker_date_window,
    get_daily_closes,
)
from ledgerlake.operators.positions import LEDGER_ORDER, POSITION_KEY, STARTING_CASH
from ledgerlake.operators.staging import TRADE_COLUMNS
from ledgerlake.toolkit.joins import skew_safe_join
from ledgerlake.toolkit.ordered import OrderedGroups

HOLD = "HOLD"

# The number of bars in the strategy's moving average.
AVERAGE_WINDOW = 50

# Strategy limits: a buyer must have enough cash for ten shares and may spend at most a tenth of their cash,
# and a seller may sell at most fifty shares per trade.
MIN_AFFORDABLE_SHARES = 10
CASH_PER_PURCHASE_DIVISOR = 10
MAX_SALE_SHARES = 50


def _close_cents() -> Column:
    return to_cents(col("close_price"))


def _with_signal(bars: DataFrame, window: int) -> DataFrame:
    """Compute the moving average and signal from each bar's row number and its current and lagged running totals.

    Subtracting the totals gives the window sum at a cost independent of the window size.
    The close is compared with the unrounded mean, so HOLD requires exact equality.
    """
    window_sum_cents = col("total_cents") - zero_if_null("total_before_window")
    window_bar_count = least("bar_no", lit(window))
    scaled_deviation = _close_cents() * window_bar_count - window_sum_cents
    return bars.select(
        "price_date",
        "ticker",
        "close_price",
        rounded_ratio(window_sum_cents, window_bar_count * 100, 4).alias("moving_avg"),
        when(scaled_deviation < 0, BUY)
        .when(scaled_deviation > 0, SELL)
        .otherwise(HOLD)
        .alias("signal"),
    )


def ma_signal(prices: DataFrame, window: int = AVERAGE_WINDOW) -> DataFrame:
    """Label each bar BUY if it closes below its moving average, SELL if above and HOLD if equal.

    The window covers the current and preceding bars, ordered by date and close, including duplicates.
    """
    running_totals = (
        OrderedGroups.of(
            prices.select(*TICKER_DAY_KEY, "close_price"),
            ["ticker"],
            ["price_date", "close_price"],
        )
        .running_sum(bar_no=lit(1), total_cents=_close_cents())
        .ordered_by("bar_no")
        .lag("total_before_window", col("total_cents"), window)
    )
    return _with_signal(running_totals.to_frame(), window)


def compute_moving_average(
    prices: DataFrame, window: int = AVERAGE_WINDOW
) -> DataFrame:
    """Compute the trailing moving average of the close. Early bars use a partial window."""
    return ma_signal(prices, window).drop("signal")


def compute_daily_signals(bars: DataFrame, window: int = AVERAGE_WINDOW) -> DataFrame:
    """Compute signals as in `ma_signal`, using one close per ticker and day."""
    cumulative_window = ticker_date_window().rowsBetween(Window.unboundedPreceding, 0)
    running_totals = (
        get_daily_closes(bars)
        .withColumns(
            {
                "bar_no": count("*").over(cumulative_window),
                "total_cents": F.sum(_close_cents()).over(cumulative_window),
            }
        )
        .withColumn(
            "total_before_window", lag("total_cents", window).over(ticker_date_window())
        )
    )
    return _with_signal(running_totals, window)


def backtest_ma_signal(
    bars: DataFrame, window: int = AVERAGE_WINDOW, horizon: int = 5
) -> DataFrame:
    """Summarize the change in close over the next `horizon` trading days, per ticker and signal."""
    future_close = lead("close_price", horizon).over(ticker_date_window())
    return (
        compute_daily_signals(bars, window)
        .withColumn("growth", growth_factor(future_close, col("close_price")))
        .where(col("growth").isNotNull())
        .groupBy("ticker", "signal")
        .agg(
            count("*").alias("signal_days"),
            count_if(col("growth") > 1).alias("up_days"),
            count_if(col("growth") < 1).alias("down_days"),
            avg("growth").alias("mean_growth"),
        )
    )


def _with_pre_trade_balances(trades: DataFrame, starting_cash: int) -> DataFrame:
    """Add the user's cash and share balances before each trade."""
    return (
        OrderedGroups.of(trades.select(*TRADE_COLUMNS), ["user_id"], LEDGER_ORDER)
        .running_sum(trade_no=lit(1), net_cash=zero_if_null(cash_impact()))
        .regrouped(POSITION_KEY, ["trade_no"])
        .running_sum(net_shares=zero_if_null(signed_shares()))
        .to_frame()
        .withColumns(
            {
                "cash_before": col("net_cash")
                - zero_if_null(cash_impact())
                + starting_cash,
                "shares_before": col("net_shares") - zero_if_null(signed_shares()),
            }
        )
    )


def trade_rule_audit(
    trades: DataFrame,
    bars: DataFrame,
    starting_cash: int = STARTING_CASH,
    window: int = AVERAGE_WINDOW,
) -> DataFrame:
    """Check every trade against the strategy's signal, funding and size rules.

    `signal_ok` is null on a day without a close, and all three flags are null for an unknown action.
    """
    signals = compute_daily_signals(bars, window).select(
        "ticker", col("price_date").alias("transaction_date"), "signal"
    )
    cash_before = col("cash_before")
    shares_before = col("shares_before")
    can_buy = cash_before >= MIN_AFFORDABLE_SHARES * col("price_per_share")
    buy_within_limit = notional() * CASH_PER_PURCHASE_DIVISOR <= cash_before
    sell_within_limit = col("shares_traded") <= least(
        shares_before, lit(MAX_SALE_SHARES)
    )
    return skew_safe_join(
        _with_pre_trade_balances(trades, starting_cash),
        signals,
        ["ticker", "transaction_date"],
        "left",
    ).select(
        "user_id",
        "transaction_date",
        "ticker",
        col("transaction_type").alias("action"),
        col("shares_traded").alias("shares"),
        col("price_per_share").alias("price"),
        cash_before,
        shares_before,
        when(has_valid_side(), col("signal") == col("transaction_type")).alias(
            "signal_ok"
        ),
        when(is_buy(), can_buy).when(is_sell(), shares_before > 0).alias("funded"),
        when(is_buy(), buy_within_limit)
        .when(is_sell(), sell_within_limit)
        .alias("size_ok"),
    )
