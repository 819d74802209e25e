"""Stream-stream join that marks trades to their day's closing price."""

from __future__ import annotations

import json
import time
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    rand,
    sequence,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.sides import signed_by_side
from ledgerlake.functions.times import ntz_to_instant
from ledgerlake.operators.staging import clean_bars, clean_trades
from ledgerlake.schemas import BARS, RECORD_SCHEMAS, TRADES, RecordSchema
from ledgerlake.sources.warehouse import Table, Warehouse
from ledgerlake.streaming.control import start
from ledgerlake.toolkit import files
from ledgerlake.toolkit.skew import HotKeys

MARKED_TRADES = Table("live", "marked_trades")

# How far out of ingestion order a row may arrive before it falls behind the watermark.
_WATERMARK_DELAY = "1 hour"

_LANDED_AT_COLUMNS = {BARS: "bar_landed", TRADES: "trade_landed"}
_SALT_COLUMNS = {BARS: "bar_salt", TRADES: "trade_salt"}

# Hot tickers for one side of the join, keyed by the ingestion time (epoch seconds) at which they take effect.
_SaltSchedule = dict[int, HotKeys]
_MIN_EPOCH_SECONDS = -(2**62)

# How far the clock that assigns ingestion timestamps may be ahead of this machine's.
_CLOCK_SKEW_SECONDS = 3600


def find_hot_tickers(
    history: Mapping[RecordSchema, DataFrame],
) -> dict[RecordSchema, HotKeys]:
    """Find the tickers that cause skew in each of the given raw tables."""
    return {layout: HotKeys.find(df, ["ticker"]) for layout, df in history.items()}


def _update_salt_schedule(
    warehouse: Warehouse, layout: RecordSchema, hot: HotKeys
) -> _SaltSchedule:
    """Load one join side's salt schedule, persisting a new entry if it is empty or `hot` needs more salts.

    Rows already in the join state keep their salts, so only the first entry applies retroactively. Later entries
    take effect after the latest ingestion timestamp that could have been assigned so far.
    """
    spark = warehouse.spark
    schedule_dir = files.make_folder(
        spark, f"{warehouse.progress_path(MARKED_TRADES)}.salts/{layout.name}"
    )
    saved_entries = {
        int(name): files.read_text(spark, f"{schedule_dir}/{name}")
        for name in files.children(spark, schedule_dir)
    }
    schedule = {
        effective_from: HotKeys(**json.loads(text))
        for effective_from, text in saved_entries.items()
        if text
    }
    max_salt_counts = dict(
        sorted(
            pair
            for entry in schedule.values()
            for pair in zip(entry.hashes, entry.partitions)
        )
    )
    if not schedule or any(
        salt_count > max_salt_counts.get(key_hash, 1)
        for key_hash, salt_count in zip(hot.hashes, hot.partitions)
    ):
        effective_from = (
            int(time.time()) + _CLOCK_SKEW_SECONDS if schedule else _MIN_EPOCH_SECONDS
        )
        files.write_text(
            spark, f"{schedule_dir}/{effective_from}", json.dumps(asdict(hot))
        )
        schedule[effective_from] = hot
    return schedule


def _salt_count_at(epoch_seconds: Column, schedule: _SaltSchedule) -> Column:
    """Return the salt count for a row's ticker at the given time. The count never decreases over time."""
    return greatest(
        lit(1),
        *(
            when(epoch_seconds >= effective_from, hot.salts())
            for effective_from, hot in schedule.items()
        ),
    )


def _with_salts(
    rows: DataFrame,
    layout: RecordSchema,
    schedules: Mapping[RecordSchema, _SaltSchedule],
    max_apart_hours: int,
) -> DataFrame:
    """Assign each row a random salt for its own join side and replicate it across the other side's salts.

    The salt is drawn only from those that the row's earliest possible match was replicated to.
    """
    landed_seconds = unix_seconds(_LANDED_AT_COLUMNS[layout])
    for side, schedule in schedules.items():
        random_salt = (
            rand(seed=0)
            * _salt_count_at(landed_seconds - 3600 * max_apart_hours, schedule)
        ).cast("int")
        exploded_salts = explode(
            sequence(lit(0), _salt_count_at(landed_seconds, schedule) - 1)
        )
        rows = rows.withColumn(
            _SALT_COLUMNS[side], random_salt if side == layout else exploded_salts
        )
    return rows


def start_marking_trades(
    warehouse: Warehouse,
    raw_trades: DataFrame,
    raw_bars: DataFrame,
    hot: Mapping[RecordSchema, HotKeys] | None = None,
    max_apart_hours: int = 72,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Append to `MARKED_TRADES` trades joined on ticker and day to bars ingested within `max_apart_hours` of them.

    Both streams arrive in ingestion order, so watermarks can evict rows that can no longer match.
    Streaming has no adaptive skew handling, so the tickers in `hot` (see `find_hot_tickers`) are salted. `hot` may
    change on restart: new hot tickers are salted after a `max_apart_hours` delay, with no lost or duplicate matches.
    """
    hot_tickers_by_side = dict.fromkeys(RECORD_SCHEMAS, HotKeys(["ticker"])) | dict(
        hot or {}
    )
    schedules = {
        layout: _update_salt_schedule(warehouse, layout, tickers)
        for layout, tickers in hot_tickers_by_side.items()
    }
    landed_at = ntz_to_instant(col("consumed_at"))
    trades = (
        clean_trades(raw_trades)
        .withColumn("trade_landed", landed_at)
        .drop("consumed_at")
    )
    bars = clean_bars(raw_bars).select(
        "ticker",
        col("price_date").alias("transaction_date"),
        "close_price",
        col("consumed_at").alias("bar_consumed_at"),
        landed_at.alias("bar_landed"),
    )
    trades = _with_salts(trades, TRADES, schedules, max_apart_hours).withWatermark(
        "trade_landed", _WATERMARK_DELAY
    )
    bars = _with_salts(bars, BARS, schedules, max_apart_hours).withWatermark(
        "bar_landed", _WATERMARK_DELAY
    )
    max_gap = expr(f"INTERVAL {max_apart_hours:d} HOURS")
    marked_trades = (
        trades.join(bars, ["ticker", "transaction_date", *_SALT_COLUMNS.values()])
        .where(
            col("bar_landed").between(
                col("trade_landed") - max_gap, col("trade_landed") + max_gap
            )
        )
        .select(
            col("traded_at").alias("date"),
            "user_id",
            "ticker",
            col("transaction_type").alias("action"),
            col("shares_traded").alias("shares"),
            col("price_per_share").alias("price"),
            "close_price",
            "bar_consumed_at",
            signed_by_side(
                col("shares_traded") * (col("close_price") - col("price_per_share"))
            ).alias("gain_at_close"),
        )
    )
    return start(
        warehouse.append_stream(MARKED_TRADES, marked_trades), interval_seconds
    )
