"""Health monitors for the staging tables and marts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    current_date,
    datediff,
    desc,
    first,
    lit,
    rank,
    when,
)

from ledgerlake.functions.money import percent_change, rounded_mean
from ledgerlake.toolkit.joins import skew_safe_join, union_all
from ledgerlake.toolkit.ordered import OrderedGroups

# The status labels shown on the monitoring dashboard.
FRESH, STALE = "FRESH ✓", "STALE ⚠"
PRESENT, MISSING = "PRESENT ✓", "MISSING ✗"
INCOMPLETE = "INCOMPLETE ✗"

# A larger change between consecutive closes is more likely bad data than a real market move.
ANOMALY_THRESHOLD_PCT = 20


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named table, including 0 for empty tables."""
    return union_all(
        df.agg(lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in sorted(tables.items())
    )


def check_data_freshness(
    prices: DataFrame, as_of: dt.date | None = None, max_age_days: int = 2
) -> DataFrame:
    """Report the age of each ticker's latest bar in calendar days, relative to `as_of` (default: today)."""
    age = datediff(current_date() if as_of is None else lit(as_of), "latest_date")
    return (
        prices.groupBy("ticker")
        .agg(F.max("price_date").alias("latest_date"))
        .withColumns(
            {
                "days_since_update": age,
                "freshness_status": when(age > max_age_days, STALE).otherwise(FRESH),
            }
        )
        .orderBy("ticker")
    )


def check_ticker_presence(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Report whether each watchlist ticker has any bars. Other tickers are ignored."""
    present = prices.select("ticker").distinct().withColumn("status", lit(PRESENT))
    return (
        watchlist.select("ticker")
        .join(present, "ticker", "left")
        .fillna(MISSING, "status")
        .orderBy("ticker")
    )


def daily_price_change(prices: DataFrame) -> DataFrame:
    """Compute each bar's percent change from the previous bar, ordered by date and close, regardless of date gaps."""
    bars = prices.select("price_date", "ticker", "close_price")
    return (
        OrderedGroups.of(bars, ["ticker"], ["price_date", "close_price"])
        .lag("prev_close", col("close_price"))
        .to_frame()
        .withColumn(
            "pct_change", percent_change(col("close_price"), col("prev_close"), 2)
        )
    )


def find_price_anomalies(
    prices: DataFrame, threshold_pct: float = ANOMALY_THRESHOLD_PCT
) -> DataFrame:
    """Return bars whose rounded absolute percent change exceeds the threshold, largest first."""
    abs_change = F.abs("pct_change")
    # A global sort reads its input twice; a small shuffle before it keeps the window from running twice.
    anomalies = (
        daily_price_change(prices).where(abs_change > threshold_pct).hint("rebalance")
    )
    return anomalies.orderBy(abs_change.desc(), "ticker", "price_date")


def get_latest_snapshot(df: DataFrame, date_column: str) -> DataFrame:
    """Return the rows for the latest date in `date_column`."""
    return df.where(col(date_column) == df.agg(F.max(date_column)).scalar())


def portfolio_rank(portfolio_values: DataFrame) -> DataFrame:
    """Rank users by portfolio value on the latest day. Ties share a rank and leave a gap, as in SQL `RANK`."""
    snapshot = get_latest_snapshot(portfolio_values, "value_date")
    value_counts = snapshot.groupBy("total_portfolio_value").agg(
        F.count("*").alias("users")
    )
    ranks = (
        OrderedGroups.of(value_counts, [], ["total_portfolio_value"])
        .reversed()
        .running_sum(users_at_or_above=col("users"))
        .to_frame()
        .select(
            "total_portfolio_value",
            (col("users_at_or_above") - col("users") + 1).alias("rank"),
        )
    )
    return skew_safe_join(snapshot, ranks, ["total_portfolio_value"])


def top_users(portfolio_values: DataFrame, count: int = 5) -> DataFrame:
    """Return the top `count` rows of `portfolio_rank`, breaking ties at the cutoff by lowest user ID.

    A single top-k pass finds both the latest day and its top users, so the windows only process `count` rows.
    """
    top_users = portfolio_values.orderBy(
        desc("value_date"), desc("total_portfolio_value"), "user_id"
    ).limit(count)
    rank_window = Window.orderBy(desc("value_date"), desc("total_portfolio_value"))
    return (
        top_users.withColumns(
            {
                "rank": rank().over(rank_window),
                "latest": first("value_date").over(rank_window),
            }
        )
        .where(col("value_date") == col("latest"))
        .drop("latest")
        .orderBy("rank", "user_id")
    )


def find_incomplete_days(
    prices: DataFrame, expected_tickers: int = 5, count: int = 20
) -> DataFrame:
    """Return the most recent days with fewer tickers than expected. Days with no bars are not detected."""
    return (
        prices.groupBy("price_date")
        .agg(
            count_distinct("ticker").alias("tickers_loaded"),
            lit(INCOMPLETE).alias("status"),
        )
        .where(col("tickers_loaded") < expected_tickers)
        .orderBy(desc("price_date"))
        .limit(count)
    )


def summarize_trades(trades: DataFrame) -> DataFrame:
    """Aggregate trade counts, values and sizes per transaction type, including unknown and null types."""
    return (
        trades.groupBy("transaction_type")
        .agg(
            F.count("*").alias("trade_count"),
            F.sum("trade_value").alias("total_value"),
            rounded_mean(col("trade_value"), 2).alias("avg_trade_value"),
            rounded_mean(col("shares_traded").cast("decimal(19,0)"), 2).alias(
                "avg_shares"
            ),
        )
        .orderBy("transaction_type")
    )
