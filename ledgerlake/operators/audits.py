"""Audits that report discrepancies between the loaded data and its sources."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    inline,
    least,
    lit,
    struct,
    when,
)

from ledgerlake.functions.money import zero_if_null
from ledgerlake.functions.sides import notional
from ledgerlake.operators.bars import TICKER_DAY_KEY, get_daily_closes
from ledgerlake.operators.staging import BAR_KEY, PRICE_COLUMNS, TRADE_KEY
from ledgerlake.schemas import BARS, TRADES
from ledgerlake.toolkit.joins import skew_safe_join

HALF_CENT = Decimal("0.005")


def _find_duplicate_keys(
    df: DataFrame, dataset: str, key: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    return (
        df.groupBy(*key, *value_columns)
        .count()
        .groupBy(*key)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("versions"),
            lit(dataset).alias("dataset"),
        )
        .where(col("row_count") > 1)
        .withColumnsRenamed({key[0]: "key_day", "transaction_type": "action"})
    )


def find_merge_key_conflicts(bars: DataFrame, trades: DataFrame) -> DataFrame:
    """Find duplicate merge keys. `versions` is 1 if the rows' values match, and greater if they conflict."""
    duplicate_bar_keys = _find_duplicate_keys(
        bars, "stg_stock_prices", BAR_KEY, [*PRICE_COLUMNS, "volume"]
    )
    trade_value_columns = ["shares_traded", "price_per_share", "trade_value"]
    duplicate_trade_keys = _find_duplicate_keys(
        trades, "stg_portfolio_transactions", TRADE_KEY, trade_value_columns
    )
    duplicate_keys = duplicate_bar_keys.unionByName(
        duplicate_trade_keys, allowMissingColumns=True
    )
    return duplicate_keys.select(
        "dataset", "key_day", "ticker", "user_id", "action", "row_count", "versions"
    )


def build_late_arrival_report(bars: DataFrame, trades: DataFrame) -> DataFrame:
    """Count the late-arriving rows that a daily high-water mark load would skip, per dataset and landing day."""
    landing_key = ["dataset", "landing_day"]
    landing_day = col("consumed_at").cast("date")
    arrival_counts = (
        bars.select(lit(BARS.dataset), landing_day, "price_date")
        .union(trades.select(lit(TRADES.dataset), landing_day, "transaction_date"))
        .toDF(*landing_key, "day")
        .groupBy(*landing_key, "day")
        .count()
    )
    # The collected list stays small: after the count, a landing day has at most one entry per calendar day.
    daily_loads = arrival_counts.groupBy(*landing_key).agg(
        F.max("day").alias("newest_day"),
        collect_list(struct("day", "count")).alias("days"),
    )
    prior_loads_window = (
        Window.partitionBy("dataset")
        .orderBy("landing_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    days_behind = datediff("high_water_day", "day")
    return (
        daily_loads.withColumn(
            "high_water_day", F.max("newest_day").over(prior_loads_window)
        )
        .select(*landing_key, "high_water_day", inline("days"))
        .groupBy(*landing_key, "high_water_day")
        .agg(
            F.sum("count").alias("landed_rows"),
            zero_if_null(F.sum(when(days_behind >= 0, col("count")))).alias(
                "skipped_rows"
            ),
            F.max(when(days_behind >= 0, days_behind)).alias("max_days_behind"),
        )
    )


def audit_trade_prices(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Return one row per trade and issue: a missing bar, a price outside the day's range, or a value mismatch."""
    daily_ranges = get_daily_closes(bars, "high_price", "low_price").select(
        "ticker",
        col("price_date").alias("transaction_date"),
        "close_price",
        "high_price",
        "low_price",
    )
    price = col("price_per_share")
    value = col("trade_value")
    # Allow for rounding to cents: half a cent per share, plus half a cent for the trade value itself.
    rounding_tolerance = (col("shares_traded").cast("decimal(19,0)") + 1) * HALF_CENT
    issues = array(
        when(col("close_price").isNull(), "no_bar"),
        when((price < col("low_price")) | (price > col("high_price")), "outside_range"),
        when(
            value.isNull() | (F.abs(value - notional()) > rounding_tolerance),
            "value_mismatch",
        ),
    )
    return (
        skew_safe_join(trades, daily_ranges, ["ticker", "transaction_date"], "left")
        .select(
            explode(issues).alias("issue"),
            col("traded_at").alias("date"),
            "user_id",
            "ticker",
            col("shares_traded").alias("shares"),
            price.alias("price"),
            value.alias("value"),
            "low_price",
            "high_price",
        )
        .where(col("issue").isNotNull())
    )


def find_feed_restatements(
    feed_bars: DataFrame, bars: DataFrame, tolerance: float = 0.006
) -> DataFrame:
    """Find stored closes that differ from the latest download by more than the tolerance for rounding to cents.

    Vendors adjust historical closes for dividends and splits, and an incremental load never reprocesses them.
    `feed_bars` contains normalized feed rows.
    """
    close = col("close")
    feed_closes = (
        feed_bars.where(col("date").isNotNull() & (close > 0) & (close < float("inf")))
        .groupBy("ticker", col("date").cast("date").alias("price_date"))
        .agg(F.max(struct("download_id", close))["close"].alias("feed_close"))
    )
    stored_closes = get_daily_closes(bars).select(
        *TICKER_DAY_KEY, col("close_price").cast("double").alias("stored_close")
    )
    return (
        stored_closes.join(feed_closes, list(TICKER_DAY_KEY))
        .where(F.abs(col("feed_close") - col("stored_close")) > tolerance)
        .withColumn("ratio", col("feed_close") / col("stored_close"))
    )


def batch_stream_reconciliation(
    batch_trades: DataFrame, stream_trades: DataFrame
) -> DataFrame:
    """Count the matched, batch-only and stream-only raw trades per trade day.

    Trades have no ID, so the two sources are compared as multisets of their data columns.
    """
    is_batch = col("by_file")
    tagged_trades = batch_trades.select(
        *TRADES.columns, lit(True).alias("by_file")
    ).union(stream_trades.select(*TRADES.columns, lit(False)))
    return (
        tagged_trades.groupBy(*TRADES.columns)
        .agg(
            count_if(is_batch).alias("batch_rows"),
            count_if(~is_batch).alias("stream_rows"),
        )
        .groupBy(col("date").cast("date").alias("trade_day"))
        .agg(
            F.sum("batch_rows").alias("batch_rows"),
            F.sum("stream_rows").alias("stream_rows"),
            F.sum(least("batch_rows", "stream_rows")).alias("matched_rows"),
        )
        .withColumns(
            {
                f"only_{source}": col(f"{source}_rows") - col("matched_rows")
                for source in ("batch", "stream")
            }
        )
    )
