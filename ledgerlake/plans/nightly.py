"""Nightly pipeline: export the feeds, reload both raw tables, build the models and test them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerlake.plans.exports import export_feeds, export_path
from ledgerlake.plans.loading import loaded_rows, reload_raw
from ledgerlake.plans.models import (
    compute_control_totals,
    refresh_models,
    read_stored_models,
)
from ledgerlake.plans.steps import run_once
from ledgerlake.plans.validation import ValidationReport, validate_models
from ledgerlake.schemas import BARS, RECORD_SCHEMAS, TRADES, RecordSchema
from ledgerlake.sources.csv_files import read_lines
from ledgerlake.sources.warehouse import Warehouse
from ledgerlake.toolkit.session import run_concurrently


class StepFailed(Exception):
    """Raised when a step of the nightly run fails. Subsequent steps are not run."""

    def __init__(self, step: str) -> None:
        super().__init__(f"The nightly run failed in its {step} step")
        self.step = step


@dataclass(frozen=True)
class NightlyRun:
    """The model validation report, and each stored table's row count, control total and failed test count."""

    tests: ValidationReport
    tables: DataFrame


def run_nightly(
    warehouse: Warehouse,
    run_id: str,
    feed: DataFrame,
    trade_lines: DataFrame,
    watchlist: DataFrame,
) -> NightlyRun:
    """Run the four steps in order. Rerunning with the same `run_id` resumes after the last completed step.

    Failed tests do not trigger a rollback; call `tests.raise_on_failure()` on the result to make them fatal.
    """
    spark = warehouse.spark

    def load_raw_tables() -> None:
        lines = {
            BARS: read_lines(spark, export_path(warehouse, BARS)),
            TRADES: trade_lines,
        }
        run_concurrently(
            spark,
            lambda layout: reload_raw(warehouse, layout, lines[layout]),
            RECORD_SCHEMAS,
        )

    _run_step_once(warehouse, run_id, "export", lambda: export_feeds(warehouse, feed))
    _run_step_once(warehouse, run_id, "load", load_raw_tables)
    _run_step_once(
        warehouse,
        run_id,
        "build",
        lambda: refresh_models(warehouse, _read_raw_tables(warehouse)),
    )
    with _wrap_step_errors("test"):
        report = validate_models(warehouse, watchlist)

    stored_tables = {
        layout.name: df for layout, df in _read_raw_tables(warehouse).items()
    } | read_stored_models(warehouse)
    failure_counts = (
        report.results.where(~col("success"))
        .groupBy("dataset")
        .count()
        .toDF("table_name", "failed_tests")
    )
    return NightlyRun(
        report,
        compute_control_totals(stored_tables)
        .join(failure_counts, "table_name", "left")
        .fillna(0, "failed_tests"),
    )


def _read_raw_tables(warehouse: Warehouse) -> dict[RecordSchema, DataFrame]:
    return {layout: loaded_rows(warehouse, layout) for layout in RECORD_SCHEMAS}


@contextmanager
def _wrap_step_errors(step: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise StepFailed(step) from error


def _run_step_once(
    warehouse: Warehouse, run_id: str, step: str, step_fn: Callable[[], object]
) -> None:
    with _wrap_step_errors(step):
        run_once(warehouse, run_id, step, step_fn)
