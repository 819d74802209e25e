"""Per-ticker and market-relative statistics computed from daily close prices."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    covar_pop,
    inline,
    lit,
    row_number,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from ledgerlake.functions.money import growth_factor
from ledgerlake.functions.numerics import exponential_moving_average
from ledgerlake.operators.bars import (
    TICKER_DAY_KEY,
    ticker_date_window,
    get_daily_closes,
    compute_daily_returns,
)
from ledgerlake.toolkit.ordered import OrderedGroups
from ledgerlake.toolkit.scratch import truncate_lineage

TRADING_DAYS_PER_YEAR = 252


def compute_rolling_volatility(bars: DataFrame, window: int = 20) -> DataFrame:
    """Compute daily returns and their annualized rolling standard deviation, which is null until the window is full."""
    rolling_window = ticker_date_window().rowsBetween(1 - window, 0)
    is_window_full = row_number().over(ticker_date_window()) > window
    volatility = stddev_samp("daily_return").over(rolling_window) * math.sqrt(
        TRADING_DAYS_PER_YEAR
    )
    return compute_daily_returns(bars).withColumn(
        "volatility", when(is_window_full, volatility)
    )


def compute_max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery dates.

    The dates are null if the ticker has no drawdown.
    """
    price_date = col("price_date")
    close = col("close_price")
    trough = col("worst")
    cumulative_window = ticker_date_window().rowsBetween(Window.unboundedPreceding, 0)
    drawdown_point = struct(
        growth_factor(close, col("peak")).alias("share_of_peak"), price_date, "peak"
    )
    has_drawdown = trough["share_of_peak"] < 1
    is_recovered = (price_date > trough["price_date"]) & (close >= trough["peak"])
    return (
        get_daily_closes(bars)
        .withColumn("peak", F.max(close).over(cumulative_window))
        .withColumn("worst", F.min(drawdown_point).over(Window.partitionBy("ticker")))
        .groupBy("ticker")
        .agg(
            (1 - F.min(trough["share_of_peak"])).alias("max_drawdown"),
            F.min(when(has_drawdown & (close == trough["peak"]), price_date)).alias(
                "peak_date"
            ),
            F.min(when(has_drawdown, trough["price_date"])).alias("trough_date"),
            F.min(when(has_drawdown & is_recovered, price_date)).alias("recovery_date"),
        )
    )


def _compute_ema(series: Column, span: int) -> Column:
    def compute_batch_ema(batch: pa.Array) -> pa.Array:
        lengths = batch.value_lengths().to_numpy()
        values = exponential_moving_average(batch.flatten().to_numpy(), lengths, span)
        return pa.ListArray.from_arrays([0, *lengths.cumsum()], values)

    return arrow_udf(compute_batch_ema, "array<double>")(series.cast("array<double>"))


def compute_exponential_averages(
    bars: DataFrame, fast: int = 12, slow: int = 26
) -> DataFrame:
    """Compute fast and slow EMAs over each ticker's full history, and their spread (fast minus slow)."""
    fast_name = f"ema_{fast}"
    slow_name = f"ema_{slow}"
    sorted_closes = sort_array(collect_list(struct("price_date", "close_price")))
    return (
        get_daily_closes(bars)
        .groupBy("ticker")
        .agg(sorted_closes.alias("days"))
        .select("ticker", "days.price_date", "days.close_price")
        .withColumns(
            {
                f"ema_{span}": _compute_ema(col("close_price"), span)
                for span in (fast, slow)
            }
        )
        .select(
            "ticker",
            inline(arrays_zip("price_date", "close_price", fast_name, slow_name)),
        )
        .withColumn("spread", F.round(col(fast_name) - col(slow_name), 6))
    )


def compute_market_returns(returns: DataFrame) -> DataFrame:
    """Compute the exact median return per day, using ranks so that no task holds a whole day in memory."""
    # Small enough to broadcast: one row per calendar day.
    ticker_counts = broadcast(
        returns.groupBy("price_date").agg(count("*").alias("tickers"))
    )
    ordered_returns = OrderedGroups.of(
        returns.select("price_date", "daily_return"), ["price_date"], ["daily_return"]
    )
    return (
        ordered_returns.running_sum(place=lit(1))
        .to_frame()
        .join(ticker_counts, "price_date")
        .where(F.abs(2 * col("place") - 1 - col("tickers")) <= 1)
        .groupBy("price_date")
        .agg(avg("daily_return").alias("market_return"))
    )


def compute_ticker_beta(bars: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute each ticker's beta and correlation against the median market return.

    Both are null if the market return is constant. A ticker with constant returns has beta 0 and a null correlation.
    """
    ticker_ret = col("daily_return")
    market_ret = col("market_return")
    returns = truncate_lineage(
        compute_daily_returns(bars)
        .where(ticker_ret.isNotNull())
        .select(*TICKER_DAY_KEY, ticker_ret)
    )
    market_varies = F.min(market_ret) < F.max(market_ret)
    ticker_varies = F.min(ticker_ret) < F.max(ticker_ret)
    beta = try_divide(covar_pop(ticker_ret, market_ret), var_pop(market_ret))
    correlation = try_divide(
        covar_pop(ticker_ret, market_ret),
        sqrt(var_pop(ticker_ret) * var_pop(market_ret)),
    )
    return (
        # Small enough to broadcast: one market return per calendar day.
        returns.join(broadcast(compute_market_returns(returns)), "price_date")
        .groupBy("ticker")
        .agg(
            count("*").alias("observations"),
            when(market_varies, when(ticker_varies, beta).otherwise(0.0)).alias("beta"),
            when(market_varies & ticker_varies, correlation).alias("correlation"),
        )
        .where(col("observations") >= min_returns)
    )
