"""Queries that build and materialize the staging tables and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import staging
from ledgerlake.plans import models
from ledgerlake.plans.validation import validate_models
from ledgerlake.queries.common import plain_numbers, read_bars, read_raw
from ledgerlake.schemas import BARS, TRADES, RecordSchema
from ledgerlake.sources.inputs import InputTables
from ledgerlake.sources.warehouse import Warehouse


def _build_staging(
    spark: SparkSession, data_dir: str, layout: RecordSchema
) -> DataFrame:
    raw = InputTables(spark, data_dir).raw(layout)
    return models.refresh_staging(
        Warehouse.scratch(spark), models.STAGING[layout], raw, full_refresh=True
    )


def _build_mart(spark: SparkSession, data_dir: str, mart: models.Mart) -> DataFrame:
    layouts_by_model = {model.name: layout for layout, model in models.STAGING.items()}
    staged_inputs = (
        model.clean(InputTables(spark, data_dir).raw(layouts_by_model[model.name]))
        for model in mart.inputs
    )
    return models.rebuild_mart(Warehouse.scratch(spark), mart, *staged_inputs)


@plain_numbers
def bar_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and open-to-close return of each valid bar."""
    bars_with_metrics = staging.with_bar_metrics(read_bars(spark, data_dir))
    return bars_with_metrics.select(
        "price_date", "ticker", "daily_range", "daily_return_pct"
    )


@plain_numbers
def cash_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid trade's impact on the user's cash balance."""
    return staging.stage_trades(InputTables(spark, data_dir).raw(TRADES)).select(
        *staging.TRADE_KEY, "cash_impact"
    )


@plain_numbers
def stage_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the staging table of cleaned bars."""
    return _build_staging(spark, data_dir, BARS)


@plain_numbers
def stage_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the staging table of cleaned trades."""
    return _build_staging(spark, data_dir, TRADES)


@plain_numbers
def dim_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stock dimension."""
    return _build_mart(spark, data_dir, models.DIM_STOCKS)


@plain_numbers
def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the user dimension."""
    return _build_mart(spark, data_dir, models.DIM_USERS)


@plain_numbers
def daily_portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the portfolio value fact table."""
    return _build_mart(spark, data_dir, models.PORTFOLIO_VALUE)


@plain_numbers
def user_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the profit and loss fact table."""
    return _build_mart(spark, data_dir, models.USER_PNL)


@plain_numbers
def refresh_marts_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of all six models, and report each table's row count and control total."""
    tables = models.refresh_models(
        Warehouse.scratch(spark), read_raw(spark, data_dir), full_refresh=True
    )
    return models.compute_control_totals(tables)


@plain_numbers
def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the six models, and summarize the test results per model and overall."""
    warehouse = Warehouse.scratch(spark)
    models.refresh_models(warehouse, read_raw(spark, data_dir))
    return validate_models(warehouse, InputTables(spark, data_dir).watchlist()).summary


@plain_numbers
def materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the six models as views instead of tables, and query each by name to compute its control total."""
    warehouse = Warehouse.scratch(spark)
    views = models.refresh_models(warehouse, read_raw(spark, data_dir), as_views=True)
    return models.compute_control_totals(
        {name: spark.table(f"{warehouse.prefix}{name}") for name in views}
    )
