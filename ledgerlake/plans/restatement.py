"""Incremental updates to the portfolio value fact table, with a change log of every restated row."""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from ledgerlake.operators.marts import daily_portfolio_value
from ledgerlake.operators.merging import anti_join_null_safe
from ledgerlake.operators.staging import clean_bars, clean_trades
from ledgerlake.plans.steps import run_once
from ledgerlake.schemas import BARS, TRADES, RecordSchema
from ledgerlake.sources.warehouse import (
    Partitioning,
    Table,
    Warehouse,
    partition_by_month,
)
from ledgerlake.toolkit import files
from ledgerlake.toolkit.joins import broadcast_if_small, skew_safe_join
from ledgerlake.toolkit.scratch import truncate_lineage

LIVE_VALUES = Table(
    "live", "fct_daily_portfolio_value", partition_by_month("value_date")
)
VALUE_CHANGES = Table("live", "portfolio_value_changes", Partitioning("run", "run_no"))

_MERGE_KEY = ["user_id", "value_date"]


def restate_portfolio_value(
    warehouse: Warehouse, raw: Mapping[RecordSchema, DataFrame]
) -> DataFrame:
    """Incrementally update `LIVE_VALUES` from the append-only raw tables and return the change log of all runs.

    The first run does a full load and logs no changes. Later runs recompute only the users and dates affected by newly
    landed rows, and rewrite only the month partitions that changed. Changes are logged before they are applied, and
    each run first completes the previous one, so reruns and restarts are idempotent.
    """
    spark = warehouse.spark
    watermarks_path = f"{warehouse.progress_path(LIVE_VALUES)}.json"
    trades = clean_trades(raw[TRADES])
    bars = clean_bars(raw[BARS])
    new_watermarks = [
        df.agg(F.max("consumed_at").cast("string")).first()[0] for df in (trades, bars)
    ]
    if not warehouse.exists(VALUE_CHANGES):
        warehouse.overwrite(
            LIVE_VALUES, LIVE_VALUES.gather(daily_portfolio_value(trades, bars))
        )
        empty_df = warehouse.read(LIVE_VALUES).limit(0)
        warehouse.overwrite(
            VALUE_CHANGES,
            diff_portfolio_values(empty_df, empty_df).withColumn("run_no", lit(0)),
        )
    else:
        run_no = _apply_latest_changes(warehouse) + 1
        watermarks = json.loads(
            files.read_text(spark, watermarks_path) or "[null, null]"
        )
        affected_ranges = broadcast_if_small(
            truncate_lineage(
                _find_affected_user_days(
                    trades, *map(_filter_landed_since, (trades, bars), watermarks)
                )
            )
        )
        recomputed_values = daily_portfolio_value(
            skew_safe_join(trades, affected_ranges, ["user_id"], "left_semi"), bars
        )
        old, new = (
            skew_safe_join(values, affected_ranges, ["user_id"]).where(
                col("value_date").between(col("first_day"), col("last_day"))
            )
            for values in (warehouse.read(LIVE_VALUES), recomputed_values)
        )
        warehouse.rewrite(
            VALUE_CHANGES,
            diff_portfolio_values(old, new).withColumn("run_no", lit(run_no)),
        )
        _apply_latest_changes(warehouse)
    files.write_text(spark, watermarks_path, json.dumps(new_watermarks))
    for table in (LIVE_VALUES, VALUE_CHANGES):
        warehouse.register(table)
    return warehouse.read(VALUE_CHANGES)


def diff_portfolio_values(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return an insert, update or delete for each user and date that differs between two fact table snapshots."""

    def prefix_measures(df: DataFrame, prefix: str) -> DataFrame:
        measures = df.select(*_MERGE_KEY, "total_portfolio_value", "stocks_held")
        return measures.toDF(*_MERGE_KEY, f"{prefix}_value", f"{prefix}_stocks_held")

    has_changed = (col("old_value") != col("new_value")) | (
        col("old_stocks_held") != col("new_stocks_held")
    )
    change_type = (
        when(col("old_stocks_held").isNull(), "insert")
        .when(col("new_stocks_held").isNull(), "delete")
        .when(has_changed, "update")
    )
    joined = prefix_measures(old, "old").join(
        prefix_measures(new, "new"), _MERGE_KEY, "full"
    )
    return joined.where(change_type.isNotNull()).select(
        *_MERGE_KEY,
        change_type.alias("change_type"),
        *joined.columns[len(_MERGE_KEY) :],
    )


def _filter_landed_since(rows: DataFrame, mark: str | None) -> DataFrame:
    """Keep rows from the watermark onward. The bound is inclusive, as more rows may have landed with that timestamp."""
    return (
        rows
        if mark is None
        else rows.where(col("consumed_at") >= lit(mark).cast("timestamp_ntz"))
    )


def _find_affected_user_days(
    trades: DataFrame, new_trades: DataFrame, new_bars: DataFrame
) -> DataFrame:
    """Return the date range to recompute for each user.

    A new trade affects its own date and all later ones. A new bar affects only its own date, for users who traded that
    ticker on that date.
    """
    join_keys = ["ticker", "transaction_date"]
    new_bar_keys = truncate_lineage(
        new_bars.select("ticker", "price_date").toDF(*join_keys).distinct()
    )
    repriced_trades = skew_safe_join(
        trades, broadcast_if_small(new_bar_keys), join_keys, "left_semi"
    )
    return (
        new_trades.select(
            "user_id", "transaction_date", lit("9999-12-31").cast("date").alias("until")
        )
        .union(
            repriced_trades.select("user_id", "transaction_date", "transaction_date")
        )
        .groupBy("user_id")
        .agg(
            F.min("transaction_date").alias("first_day"),
            F.max("until").alias("last_day"),
        )
    )


def _apply_latest_changes(warehouse: Warehouse) -> int:
    """Apply the latest run in the change log if it is still pending, and return its run number."""
    warehouse.recover(VALUE_CHANGES)
    run_no = max(warehouse.partitions(VALUE_CHANGES), default=0)
    if run_no:
        run_once(
            warehouse,
            f"restatement_{run_no}",
            "apply",
            partial(_apply, warehouse, run_no),
        )
    return run_no


def _apply(warehouse: Warehouse, run_no: int) -> None:
    warehouse.recover(LIVE_VALUES)
    changes = warehouse.read(VALUE_CHANGES, [run_no])
    is_upsert = col("change_type") != "delete"
    # Safe to collect: at most one row per calendar month.
    has_upserts_by_month = dict(
        changes.groupBy(expr(LIVE_VALUES.partitioning.expression))
        .agg(F.max(is_upsert))
        .collect()
    )

    def merge_changes(target: DataFrame) -> DataFrame:
        upserts = changes.where(is_upsert).select(
            *_MERGE_KEY, "new_value", "new_stocks_held"
        )
        return anti_join_null_safe(target, changes, _MERGE_KEY).union(upserts)

    # A partition overwrite cannot empty a partition, so overwrite the whole table if a month loses all its rows.
    delete_only_partitions = (
        warehouse.read(LIVE_VALUES, [month])
        for month, has_upserts in has_upserts_by_month.items()
        if not has_upserts
    )
    if any(
        anti_join_null_safe(partition, changes, _MERGE_KEY).isEmpty()
        for partition in delete_only_partitions
    ):
        warehouse.overwrite(
            LIVE_VALUES, LIVE_VALUES.gather(merge_changes(warehouse.read(LIVE_VALUES)))
        )
    else:
        warehouse.rewrite(
            LIVE_VALUES,
            merge_changes(warehouse.read(LIVE_VALUES, list(has_upserts_by_month))),
        )
