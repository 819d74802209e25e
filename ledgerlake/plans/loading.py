"""Ingest source files by loading them into the raw tables or publishing them to a topic."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from ledgerlake.functions.times import utc_now
from ledgerlake.operators.checks import run_checks
from ledgerlake.operators.suites import quality_gate_suite
from ledgerlake.schemas import RecordSchema
from ledgerlake.sources.csv_files import parse_records
from ledgerlake.sources.messages import encode_messages
from ledgerlake.sources.records import filter_accepted, filter_rejected
from ledgerlake.sources.topics import Topic
from ledgerlake.sources.warehouse import Table, Warehouse
from ledgerlake.toolkit.scratch import truncate_lineage, persisted

log = logging.getLogger(__name__)


def raw_table(layout: RecordSchema) -> Table:
    """Return the raw table that batch loads overwrite."""
    return Table("raw", layout.name)


def loaded_rows(warehouse: Warehouse, layout: RecordSchema) -> DataFrame:
    """Read the rows from the latest batch load, including their `_loaded_at` timestamp."""
    return warehouse.read(raw_table(layout))


def rejected_lines_table(layout: RecordSchema) -> Table:
    """Return the table of lines rejected by the latest load or publish, with their file, line number and reason."""
    return Table("rejects", f"{layout.name}_lines")


@contextmanager
def _quarantine_rejected_lines(
    warehouse: Warehouse, layout: RecordSchema, parsed: DataFrame
) -> Iterator[DataFrame]:
    """Quarantine rejected lines and yield the accepted records, persisting so each line is parsed only once."""
    rejected_line_text = when(col("reason").isNotNull(), col("line_text"))
    with persisted(parsed.withColumn("line_text", rejected_line_text)) as records:
        rejected_lines = filter_rejected(records).select(
            "file_name", "line_no", "reason", "field_name", "line_text"
        )
        warehouse.overwrite(rejected_lines_table(layout), rejected_lines)
        yield filter_accepted(records)


def _overwrite_raw(warehouse: Warehouse, layout: RecordSchema, df: DataFrame) -> None:
    warehouse.overwrite(
        raw_table(layout), df.select(*layout.columns, utc_now().alias("_loaded_at"))
    )


def reload_raw(warehouse: Warehouse, layout: RecordSchema, lines: DataFrame) -> int:
    """Overwrite a raw table with the accepted CSV records, then verify and return the stored row count."""
    with _quarantine_rejected_lines(
        warehouse, layout, parse_records(lines, layout).drop("texts")
    ) as records:
        _overwrite_raw(warehouse, layout, records)
        expected_count = records.count()
    stored_count = loaded_rows(warehouse, layout).count()
    if stored_count != expected_count:
        raise RuntimeError(
            f"raw.{layout.name} holds {stored_count} rows after a load of {expected_count}"
        )
    log.info("Loaded %d rows into raw.%s", stored_count, layout.name)
    return stored_count


def publish_files(
    warehouse: Warehouse, layout: RecordSchema, lines: DataFrame, topic: Topic
) -> int:
    """Publish each accepted CSV record as a JSON message, and return the number published."""
    with _quarantine_rejected_lines(
        warehouse, layout, parse_records(lines, layout)
    ) as records:
        published_count = topic.publish(encode_messages(records, layout))
    log.info("Published %d messages to %s", published_count, layout.name)
    return published_count


@dataclass(frozen=True)
class QualityGateResult:
    """Quality gate check results, each with the dataset's `admitted` flag, and the names of the failed checks."""

    results: DataFrame
    failed_checks: list[str]


def validate_and_load(
    warehouse: Warehouse, layout: RecordSchema, df: DataFrame
) -> QualityGateResult:
    """Overwrite a raw table if every row passes the quality gate; otherwise leave it unchanged."""
    results = truncate_lineage(
        run_checks(layout.dataset, df, quality_gate_suite(layout))
    )
    failed_checks = [row.check_name for row in results.where(~col("success")).collect()]
    if failed_checks:
        log.warning("Refused %s: %s", layout.dataset, ", ".join(failed_checks))
    else:
        _overwrite_raw(warehouse, layout, df)
    gate_results = results.select(
        "dataset",
        "check_name",
        "observed",
        "success",
        lit(not failed_checks).alias("admitted"),
    )
    return QualityGateResult(gate_results, failed_checks)
