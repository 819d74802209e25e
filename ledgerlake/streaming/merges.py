"""Streaming jobs that keep their state in a warehouse table.

These jobs must handle arbitrarily late data, so a watermark could never evict their state. The table
itself serves as the state instead: each micro-batch is reduced to one row per key and compared
with only the affected partitions. Every update is idempotent, so batches are safe to replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.money import percent_change
from ledgerlake.operators.bars import TICKER_DAY_KEY, deduplicate_bars
from ledgerlake.operators.monitors import ANOMALY_THRESHOLD_PCT
from ledgerlake.operators.staging import clean_bars
from ledgerlake.plans.incremental import insert_new_keys, merge_into, upsert_into
from ledgerlake.schemas import TRADES
from ledgerlake.sources.warehouse import (
    Table,
    Warehouse,
    partition_by_day,
    partition_by_month,
)
from ledgerlake.streaming.control import start_foreach_batch
from ledgerlake.toolkit.scratch import persisted

DISTINCT_TRADES = Table("live", "distinct_trades", partition_by_day("date"))
CURRENT_BARS = Table("live", "current_bars", partition_by_day("price_date"))
PRICE_ALERTS = Table("live", "price_alerts", partition_by_month("price_date"))
LATEST_CLOSES = Table("live", "newest_closes")


def start_deduplicating_trades(
    warehouse: Warehouse, raw_trades: DataFrame, interval_seconds: float | None = None
) -> StreamingQuery:
    """Deduplicate an ingestion-ordered stream into `DISTINCT_TRADES`, keeping each trade's first ingestion time."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        distinct_trades = batch_df.groupBy(*TRADES.columns).agg(
            F.min("consumed_at").alias("first_consumed_at")
        )
        insert_new_keys(warehouse, DISTINCT_TRADES, distinct_trades, TRADES.columns)

    return start_foreach_batch(
        warehouse, DISTINCT_TRADES, raw_trades, process_batch, interval_seconds
    )


def start_upserting_bars(
    warehouse: Warehouse, raw_bars: DataFrame, interval_seconds: float | None = None
) -> StreamingQuery:
    """Upsert the last-ingested valid bar per ticker and day into `CURRENT_BARS`, regardless of arrival order."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_into(
            warehouse,
            CURRENT_BARS,
            deduplicate_bars(batch_df),
            lambda existing, updates: deduplicate_bars(existing.unionByName(updates)),
        )

    return start_foreach_batch(
        warehouse, CURRENT_BARS, clean_bars(raw_bars), process_batch, interval_seconds
    )


def find_newer_bars(bars: DataFrame, latest_closes: DataFrame | None) -> DataFrame:
    """Return the bars that advance their ticker's latest date in ingestion order, with the percent change in close.

    `latest_closes` holds each ticker's latest previously seen bar. Only a day's first bar can advance the date,
    so the window functions process at most one row per ticker and day.
    """
    first_bar = F.min(
        struct("consumed_at", (-col("close_price")).alias("negated_close"))
    )
    candidates = bars.groupBy(*TICKER_DAY_KEY).agg(
        (-first_bar["negated_close"]).alias("close_price"),
        first_bar["consumed_at"].alias("consumed_at"),
    )
    if latest_closes is not None:
        # The previously seen bar has a null `consumed_at`, so it sorts first.
        candidates = candidates.unionByName(latest_closes, allowMissingColumns=True)
    ingestion_window = Window.partitionBy("ticker").orderBy("consumed_at", "price_date")
    prev_max_date = F.max("price_date").over(
        ingestion_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        candidates.withColumn(
            "advances", coalesce(col("price_date") > prev_max_date, lit(True))
        )
        .where("advances")
        .withColumn("prev_close", lag("close_price").over(ingestion_window))
        .where(col("consumed_at").isNotNull())
        .withColumn(
            "pct_change", percent_change(col("close_price"), col("prev_close"), 2)
        )
        .select(
            *TICKER_DAY_KEY, "close_price", "prev_close", "pct_change", "consumed_at"
        )
    )


def start_price_alerts(
    warehouse: Warehouse,
    raw_bars: DataFrame,
    threshold_pct: float = ANOMALY_THRESHOLD_PCT,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Append to `PRICE_ALERTS` each newer bar whose price change exceeds the threshold. Alerts are never retracted."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.recover(LATEST_CLOSES)
        latest_closes = (
            warehouse.read(LATEST_CLOSES) if warehouse.exists(LATEST_CLOSES) else None
        )
        with persisted(find_newer_bars(batch_df, latest_closes)) as price_changes:
            # Write alerts first: until the latest closes are updated, a replay produces the same alerts.
            insert_new_keys(
                warehouse,
                PRICE_ALERTS,
                price_changes.where(F.abs("pct_change") > threshold_pct),
                TICKER_DAY_KEY,
            )
            updated_closes = price_changes.groupBy("ticker").agg(
                F.max("price_date").alias("price_date"),
                max_by("close_price", "price_date").alias("close_price"),
            )
            upsert_into(warehouse, LATEST_CLOSES, updated_closes, ["ticker"])

    return start_foreach_batch(
        warehouse, PRICE_ALERTS, clean_bars(raw_bars), process_batch, interval_seconds
    )
