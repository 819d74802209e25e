"""Data quality queries: profiling, validation suites and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import audits, bars, profiles, suites
from ledgerlake.plans import validation
from ledgerlake.plans.models import compute_models, refresh_models
from ledgerlake.queries.common import plain_numbers, read_bars, read_raw, read_trades
from ledgerlake.schemas import BARS, RECORD_SCHEMAS, TRADES, RecordSchema
from ledgerlake.sources.inputs import InputTables
from ledgerlake.sources.warehouse import Warehouse
from ledgerlake.toolkit.joins import union_all


def _check_raw_table(
    spark: SparkSession, data_dir: str, layout: RecordSchema
) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    return validation.check_table(layout, inputs.raw(layout), inputs.watchlist()).drop(
        "arguments"
    )


def _run_named_checks(spark: SparkSession, data_dir: str, check_name: str) -> DataFrame:
    raw_tables = read_raw(spark, data_dir)
    results = validation.run_checks_by_name(
        check_name,
        raw_tables,
        compute_models(raw_tables),
        InputTables(spark, data_dir).watchlist(),
    )
    return results.drop("arguments")


@plain_numbers
def price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row profile of the raw bars."""
    return profiles.price_profile(InputTables(spark, data_dir).raw(BARS))


@plain_numbers
def trade_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row profile of the raw trades."""
    return profiles.trade_profile(InputTables(spark, data_dir).raw(TRADES))


@plain_numbers
def rows_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw bars and duplicates per ticker."""
    return profiles.count_rows_per_ticker(InputTables(spark, data_dir).raw(BARS))


@plain_numbers
def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows in each raw table."""
    return union_all(
        profiles.count_duplicate_rows(raw_df, layout)
        for layout, raw_df in read_raw(spark, data_dir).items()
    )


@plain_numbers
def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each raw table's row count is within the expected range."""
    return _run_named_checks(spark, data_dir, "row_count")


@plain_numbers
def check_columns_exist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each raw table has all its data columns."""
    return _run_named_checks(spark, data_dir, "column_exists")


@plain_numbers
def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for nulls in every required column of the raw tables and models."""
    return _run_named_checks(spark, data_dir, "not_null")


@plain_numbers
def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw and staging tables for unknown actions and tickers not on the watchlist."""
    return _run_named_checks(spark, data_dir, "accepted_values")


@plain_numbers
def check_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that raw prices, volumes, shares and values are within their expected ranges."""
    return _run_named_checks(spark, data_dir, "between")


@plain_numbers
def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check both dimension tables for duplicate keys."""
    return _run_named_checks(spark, data_dir, "unique")


@plain_numbers
def check_high_gte_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged bars whose high is below their low."""
    return _run_named_checks(spark, data_dir, "high_gte_low")


@plain_numbers
def check_prices_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged bars with a zero or negative price."""
    return _run_named_checks(spark, data_dir, "prices_positive")


@plain_numbers
def check_portfolio_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the negative portfolio values."""
    return _run_named_checks(spark, data_dir, "non_negative")


@plain_numbers
def validate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 18 source checks on the raw bars."""
    return _check_raw_table(spark, data_dir, BARS)


@plain_numbers
def validate_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 17 source checks on the raw trades."""
    return _check_raw_table(spark, data_dir, TRADES)


@plain_numbers
def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the source check results for the raw tables as a JSON report and read it back."""
    raw_tables = read_raw(spark, data_dir)
    watchlist = InputTables(spark, data_dir).watchlist()
    results = (
        validation.check_table(layout, raw_df, watchlist)
        for layout, raw_df in raw_tables.items()
    )
    return validation.save_report(Warehouse.scratch(spark), *results).results.drop(
        "arguments"
    )


@plain_numbers
def validate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 35 source checks on the CSV files and return the results from the saved report."""
    inputs = InputTables(spark, data_dir)
    csv_lines = {
        layout: inputs.csv_lines(layout)
        for layout in RECORD_SCHEMAS
        if inputs.has_csv_lines(layout)
    }
    return validation.validate_sources(
        Warehouse.scratch(spark), csv_lines, inputs.watchlist()
    ).results.drop("arguments")


@plain_numbers
def validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and run their 39 tests."""
    warehouse = Warehouse.scratch(spark)
    refresh_models(warehouse, read_raw(spark, data_dir))
    return validation.validate_models(
        warehouse, InputTables(spark, data_dir).watchlist()
    ).results.drop("arguments")


@plain_numbers
def failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that fail a model test and vendor rows with missing values, labeled with the failed test."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    refresh_models(warehouse, read_raw(spark, data_dir))
    return validation.store_failing_rows(
        warehouse, inputs.watchlist(), inputs.price_feed()
    )


@plain_numbers
def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all 74 checks per dataset and overall. Models that cannot be built fail their checks."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    raw_tables = {
        layout: inputs.raw(layout)
        for layout in RECORD_SCHEMAS
        if inputs.has_raw(layout)
    }
    if all(
        layout in raw_tables and set(layout.columns) <= set(raw_tables[layout].columns)
        for layout in RECORD_SCHEMAS
    ):
        refresh_models(warehouse, raw_tables)
    return validation.validate_warehouse(
        warehouse, raw_tables, inputs.watchlist()
    ).summary


@plain_numbers
def failing_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that fail a price sanity check."""
    return suites.find_failing_bars(read_bars(spark, data_dir))


@plain_numbers
def merge_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staging merge keys shared by multiple rows."""
    return audits.find_merge_key_conflicts(
        read_bars(spark, data_dir), read_trades(spark, data_dir)
    )


@plain_numbers
def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late-arriving rows that a daily high-water mark load would skip, per ingestion date."""
    return audits.build_late_arrival_report(
        read_bars(spark, data_dir), read_trades(spark, data_dir)
    )


@plain_numbers
def trade_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trades with no matching bar, a price outside the day's range or an inconsistent value."""
    return audits.audit_trade_prices(
        read_trades(spark, data_dir), read_bars(spark, data_dir)
    )


@plain_numbers
def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive trading days missing from each ticker's history."""
    return bars.price_gaps(read_bars(spark, data_dir))


@plain_numbers
def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each bar with its validity interval."""
    return bars.build_bar_revision_history(read_bars(spark, data_dir))
