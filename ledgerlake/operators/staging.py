"""Clean raw bars and trades. Staging filters rows and renames columns; it never corrects values or deduplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerlake.functions.money import percent_change
from ledgerlake.functions.sides import cash_impact

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
BAR_COLUMNS = ("price_date", "ticker", *PRICE_COLUMNS, "volume")
TRADE_COLUMNS = (
    "transaction_date",
    "user_id",
    "ticker",
    "transaction_type",
    "shares_traded",
    "price_per_share",
    "trade_value",
)

# Merge keys for the staging tables. Neither is unique.
BAR_KEY = ("price_date", "ticker")
TRADE_KEY = ("transaction_date", "user_id", "ticker", "transaction_type")


def clean_bars(raw: DataFrame) -> DataFrame:
    """Keep bars with a date, a ticker and a positive close, and apply the staging column names.

    Other columns, such as `consumed_at`, pass through. Also supports streaming DataFrames.
    """
    is_valid = col("date").isNotNull() & col("ticker").isNotNull() & (col("close") > 0)
    column_mapping = {
        "open": "open_price",
        "high": "high_price",
        "low": "low_price",
        "close": "close_price",
    }
    return (
        raw.where(is_valid)
        .withColumn("price_date", col("date").cast("date"))
        .drop("date")
        .withColumnsRenamed(column_mapping)
    )


def clean_trades(raw: DataFrame) -> DataFrame:
    """Keep trades with a date, user, ticker and positive shares and price, and apply the staging column names.

    `traded_at` keeps the time of day, and other columns pass through. Also supports streaming DataFrames.
    """
    has_required_keys = (
        col("date").isNotNull() & col("user_id").isNotNull() & col("ticker").isNotNull()
    )
    column_mapping = {
        "date": "traded_at",
        "action": "transaction_type",
        "shares": "shares_traded",
        "price": "price_per_share",
        "value": "trade_value",
    }
    return (
        raw.where(has_required_keys & (col("shares") > 0) & (col("price") > 0))
        .withColumn("transaction_date", col("date").cast("date"))
        .withColumnsRenamed(column_mapping)
    )


def with_bar_metrics(bars: DataFrame) -> DataFrame:
    """Add the high-low range and the open-to-close percentage return, which is null when the open is zero."""
    return bars.withColumns(
        {
            "daily_range": col("high_price") - col("low_price"),
            "daily_return_pct": percent_change(
                col("close_price"), col("open_price"), 4
            ).cast("decimal(18,4)"),
        }
    )


def stage_prices(raw: DataFrame) -> DataFrame:
    """Build stg_stock_prices from raw bars."""
    return with_bar_metrics(clean_bars(raw).select(*BAR_COLUMNS))


def stage_trades(raw: DataFrame) -> DataFrame:
    """Build stg_portfolio_transactions. Trades with an unknown action are kept with a null cash impact."""
    return clean_trades(raw).select(*TRADE_COLUMNS, cash_impact().alias("cash_impact"))
