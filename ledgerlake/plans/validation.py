"""Run the data quality suites and save their reports."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, to_json

from ledgerlake.operators import checks
from ledgerlake.operators.suites import (
    DEFAULT_ROW_BOUNDS,
    RowBounds,
    bar_completeness_suite,
    content_suite,
    header_suite,
    model_suites,
)
from ledgerlake.plans.models import read_stored_models
from ledgerlake.schemas import RECORD_SCHEMAS, RecordSchema
from ledgerlake.sources.csv_files import (
    get_column_positions,
    parse_file_headers,
    parse_records,
)
from ledgerlake.sources.records import filter_accepted
from ledgerlake.sources.warehouse import Table, Warehouse
from ledgerlake.toolkit.joins import union_all

log = logging.getLogger(__name__)

FAILING_ROWS = Table("rejects", "failing_rows")


class ValidationFailed(Exception):
    """Raised when validation fails. If any checks ran, their report has already been saved."""


@dataclass(frozen=True)
class ValidationReport:
    """Saved check results, with failures listed as `dataset.column: check`."""

    path: str
    results: DataFrame
    failures: list[str]

    @property
    def summary(self) -> DataFrame:
        return checks.summarize_results(self.results)

    def raise_on_failure(self) -> None:
        if self.failures:
            raise ValidationFailed(
                f"{len(self.failures)} checks failed, see {self.path}: {'; '.join(self.failures)}"
            )


def check_table(
    layout: RecordSchema,
    df: DataFrame | None,
    watchlist: DataFrame,
    row_bounds: RowBounds = DEFAULT_ROW_BOUNDS,
) -> DataFrame:
    """Run the source suite on a typed DataFrame. A missing dataset, passed as None, fails every check."""
    suite = [*header_suite(layout), *content_suite(layout, watchlist, row_bounds)]
    if df is None:
        return checks.fail_unrunnable_checks(
            watchlist.sparkSession, layout.dataset, suite
        )
    return checks.run_checks(layout.dataset, df, suite)


def check_files(
    layout: RecordSchema,
    lines: DataFrame | None,
    watchlist: DataFrame,
    row_bounds: RowBounds = DEFAULT_ROW_BOUNDS,
) -> DataFrame:
    """Run the source suite on the loadable records of CSV files. Each column must appear in every file's header."""
    if lines is None:
        return check_table(layout, None, watchlist, row_bounds)
    header_checks = [
        replace(check, amount=col(check.column).isNull())
        for check in header_suite(layout)
    ]
    headers = parse_file_headers(lines, layout)
    header_results = checks.run_checks(
        layout.dataset, get_column_positions(lines, headers), header_checks
    )
    records = filter_accepted(parse_records(lines, layout, headers))
    return header_results.union(
        checks.run_checks(
            layout.dataset, records, content_suite(layout, watchlist, row_bounds)
        )
    )


def check_models(models: Mapping[str, DataFrame], watchlist: DataFrame) -> DataFrame:
    """Test the given staging tables and marts, keyed by name. A missing model fails all of its tests."""
    return union_all(
        (
            checks.run_checks(name, models[name], suite)
            if name in models
            else checks.fail_unrunnable_checks(watchlist.sparkSession, name, suite)
        )
        for name, suite in model_suites(watchlist).items()
    )


def run_checks_by_name(
    check_name: str,
    raw: Mapping[RecordSchema, DataFrame],
    models: Mapping[str, DataFrame],
    watchlist: DataFrame,
) -> DataFrame:
    """Run the checks with the given name, such as not_null, from all suites. Tables with no such check are not read."""
    tables = {**{layout.dataset: df for layout, df in raw.items()}, **models}
    suites = {
        layout.dataset: [*header_suite(layout), *content_suite(layout, watchlist)]
        for layout in RECORD_SCHEMAS
    }
    return union_all(
        checks.run_checks(dataset, tables[dataset], matching_checks)
        for dataset, suite in (suites | model_suites(watchlist)).items()
        if (matching_checks := [check for check in suite if check.name == check_name])
    )


def save_report(warehouse: Warehouse, *results: DataFrame) -> ValidationReport:
    """Write check results to a timestamped path as JSON partitioned by dataset, and log the pass counts."""
    path = f"{warehouse.root}/reports/validation_{dt.datetime.now(dt.timezone.utc):%Y%m%d_%H%M%S_%f}"
    union_all(results).coalesce(1).write.partitionBy("dataset").json(
        path, ignoreNullFields=False
    )
    saved_results = warehouse.spark.read.json(path, checks.RESULT_SCHEMA).select(
        *results[0].columns
    )

    # Safe to collect: one row per check, regardless of data volume.
    result_rows = saved_results.collect()
    for dataset in [*sorted({row.dataset for row in result_rows}), checks.OVERALL]:
        success_flags = [
            row.success
            for row in result_rows
            if dataset in (row.dataset, checks.OVERALL)
        ]
        log.info(
            "%s: %d of %d checks passed",
            dataset,
            sum(success_flags),
            len(success_flags),
        )
    failures = sorted(
        f"{row.dataset}.{row.column_name}: {row.check_name}"
        for row in result_rows
        if not row.success
    )
    return ValidationReport(path, saved_results, failures)


def validate_sources(
    warehouse: Warehouse,
    lines: Mapping[RecordSchema, DataFrame],
    watchlist: DataFrame,
    row_bounds: RowBounds = DEFAULT_ROW_BOUNDS,
) -> ValidationReport:
    """Validate the bar and trade source files before loading. A dataset missing from `lines` fails every check."""
    results = (
        check_files(layout, lines.get(layout), watchlist, row_bounds)
        for layout in RECORD_SCHEMAS
    )
    return save_report(warehouse, *results)


def validate_models(warehouse: Warehouse, watchlist: DataFrame) -> ValidationReport:
    """Test the stored staging tables and marts."""
    return save_report(
        warehouse, check_models(read_stored_models(warehouse), watchlist)
    )


def store_failing_rows(
    warehouse: Warehouse, watchlist: DataFrame, feed: DataFrame | None = None
) -> DataFrame:
    """Overwrite `FAILING_ROWS` with rows that fail a model test and vendor feed rows with missing values.

    Each output row has the failed check, the date, user and ticker where available, and the full record as JSON.
    """
    tables = read_stored_models(warehouse)
    suites = model_suites(watchlist)
    if feed is not None:
        tables["price_feed"], suites["price_feed"] = (
            feed.withColumnRenamed("symbol", "ticker"),
            bar_completeness_suite(),
        )
    if not tables:
        raise ValidationFailed(f"There are no models under {warehouse.root}")

    def build_failure_records(name: str) -> DataFrame:
        def get_field_or_null(*candidates: str, data_type: str = "string") -> Column:
            fields = (
                col("row")[column]
                for column in candidates
                if column in tables[name].columns
            )
            return next(fields, lit(None)).cast(data_type)

        return checks.find_failing_rows(name, tables[name], suites[name]).select(
            "dataset",
            "check_name",
            "column_name",
            get_field_or_null(
                "price_date", "transaction_date", "value_date", data_type="date"
            ).alias("row_day"),
            get_field_or_null("user_id").alias("user_id"),
            get_field_or_null("ticker").alias("ticker"),
            "bad_value",
            to_json("row", {"ignoreNullFields": "false"}).alias("record"),
        )

    warehouse.overwrite(FAILING_ROWS, union_all(map(build_failure_records, tables)))
    return warehouse.read(FAILING_ROWS)


def validate_warehouse(
    warehouse: Warehouse,
    raw: Mapping[RecordSchema, DataFrame],
    watchlist: DataFrame,
    row_bounds: RowBounds = DEFAULT_ROW_BOUNDS,
) -> ValidationReport:
    """Run the source suites on the raw tables, test the models, and save a combined report."""
    source_results = (
        check_table(layout, raw.get(layout), watchlist, row_bounds)
        for layout in RECORD_SCHEMAS
    )
    return save_report(
        warehouse,
        *source_results,
        check_models(read_stored_models(warehouse), watchlist),
    )
