"""End-to-end pipelines that load the marts through the topics."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from ledgerlake.operators.suites import DEFAULT_ROW_BOUNDS, RowBounds
from ledgerlake.plans.loading import publish_files
from ledgerlake.plans.models import refresh_models
from ledgerlake.plans.steps import run_once
from ledgerlake.plans.validation import (
    ValidationReport,
    validate_models,
    validate_sources,
)
from ledgerlake.schemas import RECORD_SCHEMAS, RecordSchema
from ledgerlake.sources.topics import FolderTopic, Topic
from ledgerlake.sources.warehouse import Warehouse
from ledgerlake.streaming.control import drain_queries
from ledgerlake.streaming.landing import landed_rows, start_consumers
from ledgerlake.toolkit import files
from ledgerlake.toolkit.session import run_concurrently


@dataclass(frozen=True)
class RouteResult:
    source_checks: ValidationReport
    models: dict[str, DataFrame]
    model_tests: ValidationReport


def get_folder_topics(warehouse: Warehouse) -> dict[RecordSchema, FolderTopic]:
    """Return file-backed topics in the warehouse, created on first use, for deployments without a broker."""
    return {
        layout: FolderTopic(
            files.make_folder(warehouse.spark, f"{warehouse.root}/topics/{layout.name}")
        )
        for layout in RECORD_SCHEMAS
    }


def stream_to_marts(
    warehouse: Warehouse,
    topics: Mapping[RecordSchema, Topic],
    *,
    full_refresh: bool = True,
) -> dict[str, DataFrame]:
    """Consume all available messages from both topics, then build the models from all landed rows.

    Staging is fully refreshed by default, because an incremental run would skip late-arriving messages.
    """
    drain_queries(start_consumers(warehouse, topics))
    landed = {layout: landed_rows(warehouse, layout) for layout in RECORD_SCHEMAS}
    return refresh_models(warehouse, landed, full_refresh=full_refresh)


def files_to_marts(
    warehouse: Warehouse,
    lines: Mapping[RecordSchema, DataFrame],
    topics: Mapping[RecordSchema, Topic],
    watchlist: DataFrame,
    row_bounds: RowBounds = DEFAULT_ROW_BOUNDS,
) -> RouteResult:
    """Validate, publish and land new source files, then build and test the models.

    Failed checks are reported but do not block any rows. A fully published set of files, identified by a checksum of
    file names and contents, is not republished, so a run that failed downstream can be retried with the same call.
    """
    source_checks = validate_sources(warehouse, lines, watchlist, row_bounds)

    def publish(layout: RecordSchema) -> None:
        line_hash = xxhash64("file_name", "line_no", "line_text").cast("decimal(19,0)")
        count, checksum = lines[layout].agg(F.count("*"), F.sum(line_hash)).first()
        publish_fn = partial(
            publish_files, warehouse, layout, lines[layout], topics[layout]
        )
        run_once(
            warehouse, f"files_{count}_{checksum}", f"publish_{layout.name}", publish_fn
        )

    run_concurrently(warehouse.spark, publish, RECORD_SCHEMAS)
    models = stream_to_marts(warehouse, topics)
    return RouteResult(source_checks, models, validate_models(warehouse, watchlist))
