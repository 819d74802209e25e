"""Build one price series per ticker from an append-only bars table that may contain duplicate days.

Each series has at most one row per calendar day, so a window partitioned by ticker stays small
regardless of how many rows that ticker has in the raw table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    trunc,
    weekday,
)

from ledgerlake.functions.money import growth_factor
from ledgerlake.operators.staging import BAR_COLUMNS, PRICE_COLUMNS
from ledgerlake.toolkit.ordered import OrderedGroups

TICKER_DAY_KEY = ("ticker", "price_date")


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by price date."""
    return Window.partitionBy("ticker").orderBy("price_date")


def _max_row_per_key(
    df: DataFrame, keys: Sequence[str], sort_columns: Sequence[str]
) -> DataFrame:
    """Return the `sort_columns` values of the row that sorts last for each key, with nulls sorting first."""
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*sort_columns)).alias("best"))
        .select(*keys, "best.*")
    )


def get_daily_closes(bars: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the most recently ingested close per ticker and day, breaking ties by the highest close.

    `extra_columns` are selected from the same bar and break any remaining ties in the order given.
    """
    return _max_row_per_key(
        bars, TICKER_DAY_KEY, ["consumed_at", "close_price", *extra_columns]
    )


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Keep the most recently ingested bar per ticker and day."""
    latest_bars = get_daily_closes(
        bars, "open_price", "high_price", "low_price", "volume"
    )
    return latest_bars.select(*TICKER_DAY_KEY, *PRICE_COLUMNS, "volume", "consumed_at")


def get_latest_closes(bars: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Return the latest daily close and its date per ticker, or per finer-grained group given by `keys`."""
    return _max_row_per_key(
        bars, keys, ["price_date", "consumed_at", "close_price"]
    ).drop("consumed_at")


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Return each daily close, the previous available close and the return between them, regardless of date gaps."""
    return (
        get_daily_closes(bars)
        .select(
            *TICKER_DAY_KEY,
            "close_price",
            lag("close_price").over(ticker_date_window()).alias("prev_close"),
        )
        .withColumn(
            "daily_return", growth_factor(col("close_price"), col("prev_close")) - 1
        )
    )


def get_trading_days(bars: DataFrame) -> DataFrame:
    """Return the distinct dates that have a bar. With at most 366 rows a year, the result is safe to broadcast."""
    return bars.select("price_date").distinct()


def build_trading_calendar(bars: DataFrame) -> DataFrame:
    """Return `get_trading_days` with a zero-based `period` index and the previous and next trading days."""
    date_window = Window.orderBy("price_date")
    return get_trading_days(bars).withColumns(
        {
            "period": row_number().over(date_window) - 1,
            "previous_day": lag("price_date").over(date_window),
            "next_day": lead("price_date").over(date_window),
        }
    )


def filter_last_trading_days(bars: DataFrame, num_days: int = 50) -> DataFrame:
    """Filter bars to the last `num_days` trading days of the whole table."""
    recent_days = get_trading_days(bars).orderBy(desc("price_date")).limit(num_days)
    return bars.join(broadcast(recent_days), "price_date", "left_semi").select(
        *BAR_COLUMNS
    )


def price_gaps(bars: DataFrame) -> DataFrame:
    """Find ranges of weekday trading days missing between a ticker's consecutive bars, for backfill."""
    weekday_keys = bars.where(weekday("price_date") < 5).select(*TICKER_DAY_KEY)
    return (
        weekday_keys.distinct()
        .join(broadcast(build_trading_calendar(weekday_keys)), "price_date")
        .select(
            "ticker",
            lag("next_day").over(ticker_date_window()).alias("gap_start"),
            col("previous_day").alias("gap_end"),
            (col("period") - lag("period").over(ticker_date_window()) - 1).alias(
                "missing_days"
            ),
        )
        .where(col("missing_days") > 0)
    )


def resample_monthly_bars(bars: DataFrame) -> DataFrame:
    """Resample the deduplicated daily bars into calendar months."""
    return (
        deduplicate_bars(bars)
        .groupBy("ticker", trunc("price_date", "month").alias("month_start"))
        .agg(
            min_by("open_price", "price_date").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "price_date").alias("close_price"),
            F.sum("volume").alias("volume"),
            count("*").alias("trading_days"),
        )
    )


def build_bar_revision_history(bars: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each bar's close and volume. Unchanged values do not create a new version."""
    arrivals = _max_row_per_key(
        bars, [*TICKER_DAY_KEY, "consumed_at"], ["close_price", "volume"]
    )
    tracked_values = struct("close_price", "volume")
    versions = (
        OrderedGroups.of(arrivals, TICKER_DAY_KEY, ["consumed_at"])
        .lag("previous", tracked_values)
        .where(~tracked_values.eqNullSafe(col("previous")))
        .running_sum(version_no=lit(1))
        .reversed()
        .lag("valid_to", col("consumed_at"))
    )
    return versions.to_frame().select(
        *TICKER_DAY_KEY,
        "version_no",
        "close_price",
        "volume",
        col("consumed_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )
