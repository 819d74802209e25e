"""Vendor price feeds. A feed is the set of rows for one symbol in one download."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnan, when

from ledgerlake.functions.conversion import to_feed_timestamp
from ledgerlake.schemas import BARS
from ledgerlake.toolkit.joins import skew_safe_join

FEED_KEY = ("download_id", "symbol")


def normalize_bars(feed: DataFrame) -> DataFrame:
    """Convert feed rows to bars with local timestamps and unrounded prices. NaNs and unparseable dates become null."""
    return feed.select(
        "download_id",
        to_feed_timestamp(col("date")).alias("date"),
        col("symbol").alias("ticker"),
        *(when(~isnan(name), col(name)).alias(name) for name in BARS.money_columns),
        "volume",
    )


def find_unreadable_feeds(feed: DataFrame) -> DataFrame:
    """Find feeds with an unparseable date, such as an error message in the date field."""
    return (
        feed.where(col("date").isNotNull() & to_feed_timestamp(col("date")).isNull())
        .groupBy(*FEED_KEY)
        .agg(count("*").alias("unreadable_dates"), F.min("date").alias("example"))
    )


def union_feeds(feed: DataFrame, skipped: DataFrame | None = None) -> DataFrame:
    """Return bars from all feeds except `skipped` (by default, the unreadable feeds), without deduplicating."""
    return normalize_bars(
        skew_safe_join(
            feed,
            find_unreadable_feeds(feed) if skipped is None else skipped,
            FEED_KEY,
            "left_anti",
        )
    )
