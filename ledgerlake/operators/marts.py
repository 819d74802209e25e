"""Dimension and fact tables built from staged bars and trades."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    get,
    inline,
    lit,
    map_from_entries,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from ledgerlake.functions.money import (
    WIDE_PRECISION,
    to_cents,
    from_cents,
    prorate,
    rounded_mean,
)
from ledgerlake.functions.sides import is_buy, is_sell
from ledgerlake.operators.positions import (
    POSITION_KEY,
    compute_end_of_day_positions,
    compute_daily_positions,
    compute_running_shares,
    compute_running_shares_since,
)
from ledgerlake.toolkit.joins import skew_safe_join
from ledgerlake.toolkit.scratch import truncate_lineage
from ledgerlake.toolkit.session import compute_num_partitions
from ledgerlake.toolkit.skew import HotKeys

_TICKER_DAY_KEY = ("ticker", "value_date")

# Small enough for each task to sort in memory.
_ROWS_PER_TASK = 2_000_000


def dim_stocks(prices: DataFrame) -> DataFrame:
    """Aggregate date range, price extremes and averages per ticker. `trading_days` counts bars, including duplicates."""
    return prices.groupBy("ticker").agg(
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        count("*").alias("trading_days"),
        F.min("low_price").alias("all_time_low"),
        F.max("high_price").alias("all_time_high"),
        rounded_mean(col("close_price"), 4).alias("avg_close_price"),
        rounded_mean(col("volume").cast("decimal(19,0)"), 0)
        .cast("long")
        .alias("avg_daily_volume"),
        rounded_mean(col("daily_return_pct"), 4).alias("avg_daily_return_pct"),
    )


def dim_users(trades: DataFrame) -> DataFrame:
    """Aggregate date range, trade counts and traded value per user.

    `total_trade_volume` is a monetary amount, not a share count.
    """
    return trades.groupBy("user_id").agg(
        F.min("transaction_date").alias("first_trade_date"),
        F.max("transaction_date").alias("last_trade_date"),
        count("*").alias("total_trades"),
        count_if(is_buy()).alias("total_buys"),
        count_if(is_sell()).alias("total_sells"),
        count_distinct("ticker").alias("unique_stocks_traded"),
        F.sum("trade_value").alias("total_trade_volume"),
    )


def _select_closes(prices: DataFrame) -> DataFrame:
    return prices.select("ticker", col("price_date").alias("value_date"), "close_price")


def _get_long_positions(trades: DataFrame, since: dt.date | None = None) -> DataFrame:
    positions = (
        compute_running_shares(trades)
        if since is None
        else compute_running_shares_since(trades, since)
    )
    return positions.where(col("cumulative_shares") > 0).withColumnRenamed(
        "transaction_date", "value_date"
    )


def compute_position_values(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Value each post-trade long position at every bar for the same ticker and day.

    `daily_portfolio_value` is the sum of these values.
    """
    joined = skew_safe_join(
        _get_long_positions(trades), _select_closes(prices), _TICKER_DAY_KEY
    )
    value = col("cumulative_shares") * col("close_price")
    return joined.select(
        *POSITION_KEY,
        "value_date",
        "cumulative_shares",
        "close_price",
        value.alias("position_value"),
    )


def priced_positions(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Join each position to its ticker's bars on the days it was traded. This is the input to both fact tables.

    Each position and day has one row per bar, with `close_price` and the columns of `compute_end_of_day_positions`.
    Exactly one row per position and day has `summed_closes`, along with `long_shares` from `compute_daily_positions`.

    Trades and bars are shuffled once by ticker, with hot tickers salted by user. Only tickers that remain skewed
    after salting, because of a hot position or too many bars, need multiple shuffles.
    """
    num_partitions = compute_num_partitions(
        trades.select("ticker").union(prices.select("ticker")), _ROWS_PER_TASK
    )
    hot_tickers = HotKeys.find(trades, ["ticker"], num_partitions)
    fallback_tickers = _find_hot_tickers(prices, ["ticker"], num_partitions)
    if hot_tickers:
        fallback_tickers += _find_hot_tickers(trades, POSITION_KEY, num_partitions)
    if not fallback_tickers:
        return _join_prices_by_ticker(trades, prices, hot_tickers, num_partitions)

    needs_fallback = col("ticker").isin(*fallback_tickers)
    joined = _join_prices_by_ticker(
        trades.where(~needs_fallback),
        prices.where(~needs_fallback),
        hot_tickers,
        num_partitions,
    )
    trades = trades.where(needs_fallback)
    prices = prices.where(needs_fallback)
    eod_positions = compute_end_of_day_positions(trades).withColumnRenamed(
        "transaction_date", "value_date"
    )
    per_bar = joined.unionByName(
        skew_safe_join(eod_positions, _select_closes(prices), _TICKER_DAY_KEY),
        allowMissingColumns=True,
    )
    return per_bar.unionByName(
        _compute_daily_sums(trades, prices), allowMissingColumns=True
    )


def _find_hot_tickers(
    rows: DataFrame, keys: Sequence[str], num_partitions: int
) -> list[str]:
    """Collect the distinct tickers of the hot keys. There are at most `num_partitions` of them."""
    hot_keys = HotKeys.find(rows, keys, num_partitions)
    return (
        rows.where(hot_keys.match()).agg(collect_set("ticker")).first()[0]
        if hot_keys
        else []
    )


def _join_prices_by_ticker(
    trades: DataFrame, prices: DataFrame, hot_tickers: HotKeys, num_partitions: int
) -> DataFrame:
    join_keys = ["ticker", "salt"]
    trades = trades.withColumn(
        "salt", pmod(xxhash64("user_id"), hot_tickers.salts()).cast("int")
    )
    daily_positions = compute_daily_positions(
        trades.repartition(num_partitions, *join_keys), [*join_keys, "user_id"]
    )
    closes = _select_closes(prices).withColumn(
        "salt", explode(sequence(lit(0), hot_tickers.salts() - 1))
    )
    return (
        daily_positions.withColumnRenamed("transaction_date", "value_date")
        .join(
            _collect_closes_by_day(
                closes.repartition(num_partitions, *join_keys), join_keys
            ).hint("merge"),
            join_keys,
        )
        .select("*", inline(try_element_at("by_day", "value_date")))
        .drop("salt", "by_day")
    )


def _collect_closes_by_day(closes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a `by_day` map per key from date to close prices. Only each day's first bar has `summed_closes`."""
    bars, day_starts = col("bars"), col("starts")

    def is_day_start(index: Column) -> Column:
        return ~bars[index]["value_date"].eqNullSafe(get(bars, index - 1)["value_date"])

    def build_day_entry(start: Column, end: Column) -> Column:
        day_closes = F.slice(bars, start + 1, coalesce(end, size(bars)) - start)[
            "close_price"
        ]
        total = from_cents(
            aggregate(
                day_closes,
                lit(0).cast("long"),
                lambda acc, close: acc + to_cents(close),
            ),
            20,
        )

        def build_close_struct(close: Column, index: Column) -> Column:
            return struct(
                close.alias("close_price"),
                when(index == 0, total).alias("summed_closes"),
            )

        return struct(
            bars[start]["value_date"], transform(day_closes, build_close_struct)
        )

    entries = zip_with(
        day_starts, F.slice(day_starts, 2, size(day_starts)), build_day_entry
    )
    return (
        closes.groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("value_date", "close_price"))).alias("bars")
        )
        .withColumn("starts", F.filter(sequence(lit(0), size(bars) - 1), is_day_start))
        .select(*keys, map_from_entries(entries).alias("by_day"))
    )


def _compute_daily_sums(
    trades: DataFrame, prices: DataFrame, since: dt.date | None = None
) -> DataFrame:
    """Compute the `long_shares` and `summed_closes` columns of `priced_positions`. Safe for skewed keys."""
    summed_shares = F.sum(col("cumulative_shares").cast("decimal(19,0)"))
    shares = (
        _get_long_positions(trades, since)
        .groupBy(*POSITION_KEY, "value_date")
        .agg(summed_shares.alias("long_shares"))
    )
    closes = (
        _select_closes(prices)
        .groupBy(*_TICKER_DAY_KEY)
        .agg(F.sum("close_price").alias("summed_closes"))
    )
    return skew_safe_join(shares, closes, _TICKER_DAY_KEY)


def daily_portfolio_value(
    trades: DataFrame,
    prices: DataFrame,
    since: dt.date | None = None,
    *,
    priced: DataFrame | None = None,
) -> DataFrame:
    """Sum the values from `compute_position_values` per user and day, optionally starting at `since`.

    Only tickers traded that day are included, and every trade and duplicate bar contributes to the sum. See
    `holdings.carried_portfolio_value` for the value of all holdings. The sum over all
    trade-bar pairs equals summed shares times summed closes, so the pairs are never materialized.
    Pass `priced` to reuse the `priced_positions` result for the same trades and bars.
    """
    if since is not None:
        priced = _compute_daily_sums(
            trades, prices.where(col("price_date") >= since), since
        )
    elif priced is None:
        priced = priced_positions(trades, prices)
    shares = col("long_shares")
    closes = col("summed_closes")
    return (
        priced.where(shares.isNotNull() & closes.isNotNull())
        .groupBy("user_id", "value_date")
        .agg(
            F.sum(shares * closes).alias("total_portfolio_value"),
            count("*").alias("stocks_held"),
        )
    )


def get_valued_user_days(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the (user, date) keys of `daily_portfolio_value` without computing the values."""
    matched = skew_safe_join(
        _get_long_positions(trades),
        _select_closes(prices).select(*_TICKER_DAY_KEY),
        _TICKER_DAY_KEY,
        "left_semi",
    )
    return matched.select("user_id", "value_date").distinct()


def compute_recent_portfolio_values(
    trades: DataFrame, prices: DataFrame, days: int = 7
) -> DataFrame:
    """Cheaply compute a recent subset of `daily_portfolio_value` that includes all rows for its latest day.

    Falls back to the full history if the last `days` days covered by both tables produce no rows.
    """
    max_dates = trades.agg(F.max("transaction_date").alias("day")).union(
        prices.agg(F.max("price_date"))
    )
    since = max_dates.agg(date_sub(F.min("day"), days - 1)).first()[0]
    recent = truncate_lineage(daily_portfolio_value(trades, prices, since))
    return (
        truncate_lineage(daily_portfolio_value(trades, prices))
        if recent.isEmpty()
        else recent
    )


def user_pnl(
    trades: DataFrame, prices: DataFrame, *, priced: DataFrame | None = None
) -> DataFrame:
    """Compute profit and loss (P&L) per user, ticker and trade date, with one row per bar on that date.

    Total P&L is market value plus proceeds minus cost. It is split into realized and unrealized P&L
    in the ratio of proceeds to market value, so realized P&L varies with the close price. See
    `accounting` for measures that do not. Short positions are excluded.
    Pass `priced` to reuse the `priced_positions` result for the same trades and bars.
    """
    if priced is None:
        priced = priced_positions(trades, prices)
    positions = priced.where(col("close_price").isNotNull()).select(
        *POSITION_KEY,
        "value_date",
        col("cumulative_shares").alias("shares_held"),
        col("cumulative_cost_basis").alias("total_cost_basis"),
        col("cumulative_sell_proceeds").alias("total_sell_proceeds"),
        "close_price",
    )
    market_value = col("market")
    cost = to_cents(col("total_cost_basis"))
    proceeds = to_cents(col("total_sell_proceeds"))
    cost_of_sales = col("cost_of_sales")

    def to_amount(cents: Column) -> Column:
        return from_cents(F.round(cents), WIDE_PRECISION)

    return (
        positions.where(col("shares_held") >= 0)
        .withColumn(
            "market",
            col("shares_held") * to_cents(col("close_price")).cast("decimal(10,0)"),
        )
        .withColumn("cost_of_sales", prorate(cost, proceeds, market_value + proceeds))
        .select(
            *positions.columns,
            to_amount(market_value).alias("current_market_value"),
            to_amount(market_value + (proceeds - cost)).alias("total_pnl"),
            to_amount(proceeds - cost_of_sales).alias("realized_pnl"),
            to_amount(market_value + (cost_of_sales - cost)).alias("unrealized_pnl"),
        )
    )
