"""Health monitoring for the stored models."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from ledgerlake.functions.money import zero_if_null
from ledgerlake.operators import marts, monitors
from ledgerlake.plans.models import (
    DIM_STOCKS,
    DIM_USERS,
    PORTFOLIO_VALUE,
    STAGED_PRICES,
    STAGED_TRADES,
)
from ledgerlake.sources.warehouse import Table, Warehouse
from ledgerlake.toolkit.joins import union_all
from ledgerlake.toolkit.session import run_concurrently

COUNTED_MODELS = (STAGED_PRICES, STAGED_TRADES, DIM_STOCKS, DIM_USERS, PORTFOLIO_VALUE)


@dataclass(frozen=True)
class MonitoringReport:
    """Full results keyed by monitor name, and a summary row per monitor with its alert count and health status."""

    results: dict[str, DataFrame]
    summary: DataFrame


def compute_expected_row_counts(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each monitored model's expected row count from valid trades and bars, without building the models."""

    def count_staging_and_dimension_rows(
        df: DataFrame, key: str, staging_name: str, dimension_name: str
    ) -> DataFrame:
        totals = (
            df.groupBy(key)
            .count()
            .agg(
                zero_if_null(F.sum("count")).alias(staging_name),
                count("*").alias(dimension_name),
            )
        )
        return totals.unpivot(
            [], [dimension_name, staging_name], "table_name", "row_count"
        )

    return union_all(
        [
            count_staging_and_dimension_rows(
                prices, "ticker", STAGED_PRICES.name, DIM_STOCKS.name
            ),
            count_staging_and_dimension_rows(
                trades, "user_id", STAGED_TRADES.name, DIM_USERS.name
            ),
            monitors.table_row_counts(
                {PORTFOLIO_VALUE.name: marts.get_valued_user_days(trades, prices)}
            ),
        ]
    )


def run_monitors(
    warehouse: Warehouse,
    watchlist: DataFrame,
    as_of: dt.date | None = None,
    expected_tickers: int = 5,
) -> MonitoringReport:
    """Run the seven monitors and store each result as a table in the `monitoring` layer."""
    models = {model.name: warehouse.read(model.table) for model in COUNTED_MODELS}
    prices = models[STAGED_PRICES.name]
    always_alert = lit(True)
    never_alert = lit(False)
    is_stale = col("freshness_status") == monitors.STALE
    # Monitor name -> (result DataFrame, alert condition).
    monitor_specs: dict[str, tuple[DataFrame, Column]] = {
        "table_row_counts": (monitors.table_row_counts(models), col("row_count") == 0),
        "data_freshness": (monitors.check_data_freshness(prices, as_of), is_stale),
        "ticker_presence": (
            monitors.check_ticker_presence(prices, watchlist),
            col("status") == monitors.MISSING,
        ),
        "price_anomalies": (monitors.find_price_anomalies(prices), always_alert),
        "top_users": (monitors.top_users(models[PORTFOLIO_VALUE.name]), never_alert),
        "incomplete_days": (
            monitors.find_incomplete_days(prices, expected_tickers),
            always_alert,
        ),
        "trade_summary": (
            monitors.summarize_trades(models[STAGED_TRADES.name]),
            never_alert,
        ),
    }

    def materialize_result(name: str) -> DataFrame:
        table = Table("monitoring", name)
        warehouse.overwrite(table, monitor_specs[name][0])
        return warehouse.read(table)

    results = dict(
        zip(
            monitor_specs,
            run_concurrently(warehouse.spark, materialize_result, monitor_specs),
        )
    )
    counts = union_all(
        results[name].agg(
            lit(name).alias("monitor"),
            count("*").alias("result_rows"),
            count_if(is_alert).alias("alert_rows"),
        )
        for name, (_, is_alert) in monitor_specs.items()
    )
    return MonitoringReport(
        results, counts.withColumn("healthy", col("alert_rows") == 0)
    )
