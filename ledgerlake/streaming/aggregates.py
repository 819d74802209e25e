"""Running aggregates of the trade stream. Each task pre-aggregates, and Spark's state store keeps the totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, unix_seconds, window
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.sides import buy_value_or_zero, sell_value_or_zero
from ledgerlake.functions.times import ntz_to_instant, hour_start
from ledgerlake.operators.positions import POSITION_KEY, compute_position_totals
from ledgerlake.operators.staging import clean_trades
from ledgerlake.sources.warehouse import Table, Warehouse
from ledgerlake.streaming.changelog import Changelog
from ledgerlake.streaming.control import start

LIVE_POSITIONS = Changelog(Table("live", "positions"), POSITION_KEY)
TRADE_WINDOWS = Changelog(
    Table("live", "trade_windows"), ["ticker", "window_start", "window"]
)
TOO_LATE_TRADES = Table("rejects", "too_late_trades")


def start_positions(
    warehouse: Warehouse, raw_trades: DataFrame, interval_seconds: float | None = None
) -> StreamingQuery:
    """Maintain per-position totals in `LIVE_POSITIONS`. There is no watermark, so late trades are always included."""
    totals = compute_position_totals(clean_trades(raw_trades))
    return LIVE_POSITIONS.start(warehouse, totals, interval_seconds)


def start_trade_windows(
    warehouse: Warehouse,
    raw_trades: DataFrame,
    allowed_delay_hours: int = 48,
    interval_seconds: float | None = None,
) -> list[StreamingQuery]:
    """Aggregate an ingestion-ordered stream by ticker and clock hour; read the results with `trade_windows`.

    Lateness depends only on a trade's execution and ingestion timestamps, never on batch boundaries. The
    watermark only evicts state for windows that can no longer receive on-time trades. A trade dated
    after its ingestion must not advance the watermark prematurely, so it uses its ingestion time as
    event time and is aggregated in a separate row.
    """
    trades = clean_trades(raw_trades)
    is_too_late = col("consumed_at") > col("traded_at") + lit(
        dt.timedelta(hours=allowed_delay_hours)
    )
    totals = (
        trades.where(~is_too_late)
        .withColumn("event_time", ntz_to_instant(least("traded_at", "consumed_at")))
        .withWatermark("event_time", f"{allowed_delay_hours} hours")
        .groupBy(
            "ticker",
            hour_start(col("traded_at")).alias("window_start"),
            window("event_time", "1 hour"),
        )
        .agg(
            count("*").alias("trade_count"),
            F.sum(buy_value_or_zero("shares_traded")).alias("bought_shares"),
            F.sum(sell_value_or_zero("shares_traded")).alias("sold_shares"),
            F.min("price_per_share").alias("low_price"),
            F.max("price_per_share").alias("high_price"),
        )
        .withColumn("window", unix_seconds("window.start"))
    )
    return [
        TRADE_WINDOWS.start(warehouse, totals, interval_seconds),
        start(
            warehouse.append_stream(TOO_LATE_TRADES, trades.where(is_too_late)),
            interval_seconds,
        ),
    ]


def trade_windows(warehouse: Warehouse) -> DataFrame:
    """Return aggregates of on-time trades, one row per ticker and clock hour."""
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("trade_count", "bought_shares", "sold_shares")
    )
    hourly_groups = TRADE_WINDOWS.read(warehouse).groupBy("ticker", "window_start")
    return hourly_groups.agg(
        *sum_exprs,
        F.min("low_price").alias("low_price"),
        F.max("high_price").alias("high_price"),
    )
