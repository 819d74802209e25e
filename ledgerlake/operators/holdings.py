"""User holdings and portfolio valuation, using forward-filled positions and closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    desc,
    explode,
    greatest,
    inline,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from ledgerlake.functions.money import WIDE_PRECISION, from_cents, zero_if_null
from ledgerlake.functions.sides import (
    buy_value_or_zero,
    has_valid_side,
    signed_shares,
    sell_value_or_zero,
)
from ledgerlake.functions.times import month_number, month_start
from ledgerlake.operators.bars import (
    get_daily_closes,
    get_latest_closes,
    build_trading_calendar,
)
from ledgerlake.operators.periods import (
    explode_period_blocks,
    build_close_histories,
    sum_by_period,
    with_closes_by_user,
    with_valid_until,
)
from ledgerlake.operators.positions import (
    POSITION_KEY,
    STARTING_CASH,
    compute_position_totals,
)
from ledgerlake.toolkit.joins import skew_safe_join
from ledgerlake.toolkit.scratch import truncate_lineage


def compute_holding_values(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Value each open position at its ticker's latest close. The market value is null if the ticker has no bar."""
    return (
        skew_safe_join(
            compute_position_totals(trades).where(col("shares_held") > 0),
            get_latest_closes(bars),
            ["ticker"],
            "left",
        )
        .select(*POSITION_KEY, "shares_held", "price_date", "close_price")
        .withColumn("market_value", col("shares_held") * col("close_price"))
    )


def compute_current_holdings(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Return `compute_holding_values` with each position's weight in its user's portfolio."""
    holdings = truncate_lineage(compute_holding_values(trades, bars))
    portfolio_values = holdings.groupBy("user_id").agg(
        F.sum("market_value").alias("portfolio_value")
    )
    weight = col("market_value").cast("double") / col("portfolio_value").cast("double")
    return skew_safe_join(holdings, portfolio_values, ["user_id"]).select(
        *holdings.columns, weight.alias("weight")
    )


def pnl_leaderboard(trades: DataFrame, bars: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top users per ticker by total P&L at the latest close, excluding short positions.

    Spark keeps only each task's `top_n` rows per ticker before the shuffle, so a popular ticker does not cause skew.
    """
    total_pnl = (
        col("shares_held") * col("close_price")
        - col("total_bought")
        + col("total_sold")
    )
    rank = row_number().over(
        Window.partitionBy("ticker").orderBy(desc("total_pnl"), "user_id")
    )
    eligible_positions = compute_position_totals(trades.where(has_valid_side())).where(
        col("shares_held") >= 0
    )
    return (
        skew_safe_join(eligible_positions, get_latest_closes(bars), ["ticker"])
        .withColumn("total_pnl", total_pnl)
        .select("ticker", rank.alias("place"), "user_id", "shares_held", "total_pnl")
        .where(col("place") <= top_n)
    )


def _compute_value_by_period(
    trades: DataFrame, closes: DataFrame, final_period: int
) -> DataFrame:
    """Return (user_id, period, value, stocks) for each period in which a user holds at least one priced position.

    Each position is joined to its ticker's close history as a single row, then shuffled by user with the closes from its
    first to its last held period. It is only exploded into periods afterwards, so no row per position and period is shuffled.
    """
    cumulative_window = (
        Window.partitionBy(*POSITION_KEY)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    share_changes = trades.groupBy(*POSITION_KEY, "period").agg(
        F.sum(signed_shares()).alias("change")
    )
    position_spans = with_valid_until(
        share_changes.withColumn("shares", F.sum("change").over(cumulative_window)),
        POSITION_KEY,
        final_period,
    )
    positions = truncate_lineage(
        position_spans.where(col("shares") > 0)
        .groupBy(*POSITION_KEY)
        .agg(collect_list(struct("period", "until", "shares")).alias("spans"))
    )
    close_histories = truncate_lineage(build_close_histories(closes, final_period))

    # Both types are exact, but bigint is much faster, so use it when no sum can overflow.
    max_shares = positions.agg(zero_if_null(F.max(array_max("spans.shares")))).first()[
        0
    ]
    sum_of_max_closes = close_histories.agg(
        zero_if_null(F.sum(array_max("closes")))
    ).first()[0]
    numeric_type = (
        "bigint" if max_shares * sum_of_max_closes < 2**63 else "decimal(19,0)"
    )
    priced_positions = with_closes_by_user(
        positions, close_histories, array_min("spans.period"), array_max("spans.until")
    )
    blocks = explode_period_blocks(
        priced_positions.select("user_id", "priced_since", "closes", inline("spans"))
    )
    value = from_cents(col("total").cast("decimal(32,0)"), WIDE_PRECISION)
    return (
        sum_by_period(
            blocks,
            "user_id",
            f"CAST(shares AS {numeric_type}) * get(closes, {{period}} - priced_since)",
        )
        .select("user_id", inline("periods"))
        .where(col("terms") > 0)
        .select("user_id", "period", value.alias("value"), col("terms").alias("stocks"))
    )


def carried_portfolio_value(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each user's total portfolio value on every trading day."""
    calendar = truncate_lineage(build_trading_calendar(bars))
    first_day, num_trading_days = calendar.agg(F.min("price_date"), count("*")).first()

    # A trade takes effect on the first trading day on or after its transaction date.
    covered_dates = sequence(
        coalesce(date_add("previous_day", 1), "price_date"), "price_date"
    )
    date_to_period = calendar.select(
        explode(covered_dates).alias("transaction_date"), "period"
    )
    trades_with_period = (
        trades.where(has_valid_side())
        .withColumn("transaction_date", greatest("transaction_date", lit(first_day)))
        .join(broadcast(date_to_period), "transaction_date")
    )
    closes = get_daily_closes(bars).join(broadcast(calendar), "price_date")
    portfolio_values = _compute_value_by_period(
        trades_with_period, closes, num_trading_days - 1
    ).join(broadcast(calendar), "period")
    return portfolio_values.select(
        "user_id",
        col("price_date").alias("value_date"),
        col("value").alias("total_portfolio_value"),
        col("stocks").alias("stocks_held"),
    )


def monthly_statements(
    trades: DataFrame, bars: DataFrame, starting_cash: int = STARTING_CASH
) -> DataFrame:
    """Compute purchases, sales, cash, holdings and equity per user and month, including months with no trades."""
    monthly_trades = trades.where(has_valid_side()).withColumn(
        "period", month_number(col("transaction_date"))
    )
    turnover = truncate_lineage(
        monthly_trades.groupBy("user_id", "period").agg(
            zero_if_null(F.sum(buy_value_or_zero("trade_value"))).alias("bought"),
            zero_if_null(F.sum(sell_value_or_zero("trade_value"))).alias("sold"),
        )
    )
    final_month = turnover.agg(zero_if_null(F.max("period"))).first()[0]

    cumulative_window = (
        Window.partitionBy("user_id")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_active_month = col("month") == col("period")
    monthly_balances = (
        with_valid_until(turnover, ["user_id"], final_month)
        .withColumn(
            "closing_cash",
            F.sum(col("sold") - col("bought")).over(cumulative_window) + starting_cash,
        )
        .withColumn("month", explode(sequence("period", "until")))
        .withColumns(
            {
                name: when(is_active_month, col(name)).otherwise(0)
                for name in ("bought", "sold")
            }
        )
    )

    monthly_bars = bars.withColumn("period", month_number(col("price_date"))).where(
        col("period") <= final_month
    )
    holdings = _compute_value_by_period(
        monthly_trades,
        get_latest_closes(monthly_bars, ["ticker", "period"]),
        final_month,
    )
    return monthly_balances.join(
        holdings.withColumnRenamed("period", "month"), ["user_id", "month"], "left"
    ).select(
        "user_id",
        month_start(col("month")).alias("month_start"),
        "bought",
        "sold",
        "closing_cash",
        zero_if_null("value").alias("holdings_value"),
        (col("closing_cash") + zero_if_null("value")).alias("equity"),
    )
