"""Data profiling for raw bars and trades. Covers data columns only; ingestion timestamps are ignored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    sort_array,
    when,
)

from ledgerlake.functions.money import zero_if_null
from ledgerlake.functions.sides import BUY, SELL
from ledgerlake.operators.checks import count_null_cells
from ledgerlake.schemas import BARS, TRADES, RecordSchema


def _deduplicate_with_counts(
    raw: DataFrame, layout: RecordSchema, per: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate rows and add their occurrence count as `copies`, which weights the metrics below."""
    return raw.groupBy(*per, *layout.columns).agg(count("*").alias("copies"))


def _sum_or_zero(column: Column | str, name: str) -> Column:
    return zero_if_null(F.sum(column)).alias(name)


def _profile_metrics(layout: RecordSchema) -> list[Column]:
    return [
        _sum_or_zero("copies", "row_count"),
        F.min("date").cast("date").alias("first_date"),
        F.max("date").cast("date").alias("last_date"),
        _sum_or_zero(count_null_cells(layout.columns) * col("copies"), "null_cells"),
        _sum_or_zero(col("copies") - 1, "duplicate_rows"),
    ]


def _combined_profile_metrics() -> list[Column]:
    totals = (_sum_or_zero(name, name) for name in ("null_cells", "duplicate_rows"))
    return [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *totals,
    ]


def count_duplicate_rows(raw: DataFrame, layout: RecordSchema) -> DataFrame:
    """Count exact duplicate rows, excluding the first occurrence of each."""
    duplicate_count = _sum_or_zero(col("copies") - 1, "duplicate_rows")
    return _deduplicate_with_counts(raw, layout).agg(
        lit(layout.dataset).alias("dataset"), duplicate_count
    )


def profile_tickers(raw_bars: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the date range and the row, null and duplicate counts, grouped by ticker and any `per` columns."""
    return (
        _deduplicate_with_counts(raw_bars, BARS, per)
        .groupBy(*per, "ticker")
        .agg(*_profile_metrics(BARS))
    )


def combine_ticker_profiles(profiles: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate `profile_tickers` output. Drop `tickers` from the result to avoid collecting them all into one row."""
    return profiles.groupBy(*per).agg(
        _sum_or_zero("row_count", "row_count"),
        count("ticker").alias("ticker_count"),
        array_join(sort_array(collect_list("ticker")), ",").alias("tickers"),
        *_combined_profile_metrics(),
    )


def count_rows_per_ticker(raw_bars: DataFrame) -> DataFrame:
    """Count raw bars and exact duplicates per ticker. A corrected bar is not a duplicate."""
    bars_with_ticker = raw_bars.where(col("ticker").isNotNull())
    return profile_tickers(bars_with_ticker).select(
        "ticker", "row_count", "duplicate_rows"
    )


def price_profile(raw_bars: DataFrame) -> DataFrame:
    """Return a single-row profile: tickers, date range, and row, null and duplicate counts."""
    return combine_ticker_profiles(profile_tickers(raw_bars))


def trade_profile(raw_trades: DataFrame) -> DataFrame:
    """Return a single-row profile: date range and row, buy, sell, user, ticker, null and duplicate counts."""
    sides = {"buy_count": BUY, "sell_count": SELL}
    side_counts = (
        _sum_or_zero(when(col("action") == side, col("copies")), name)
        for name, side in sides.items()
    )
    # Pre-aggregate by position so the two distinct counts do not expand every trade into three rows.
    positions = (
        _deduplicate_with_counts(raw_trades, TRADES)
        .groupBy("user_id", "ticker")
        .agg(*_profile_metrics(TRADES), *side_counts)
    )
    return positions.agg(
        *(_sum_or_zero(name, name) for name in ("row_count", *sides)),
        count_distinct("user_id").alias("user_count"),
        count_distinct("ticker").alias("ticker_count"),
        *_combined_profile_metrics(),
    )
