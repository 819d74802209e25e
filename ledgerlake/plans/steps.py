"""Completion markers that let a rerun skip finished pipeline steps."""

from __future__ import annotations

import logging
from collections.abc import Callable

from ledgerlake.sources.warehouse import Warehouse
from ledgerlake.toolkit import files

log = logging.getLogger(__name__)


def run_once(
    warehouse: Warehouse, run_id: str, step: str, step_fn: Callable[[], object]
) -> None:
    """Call `step_fn` unless the warehouse already has a completion marker for this run and step."""
    marker_path = f"{warehouse.root}/runs/{run_id}/{step}.done"
    if files.exists(warehouse.spark, marker_path):
        log.info("Run %s has already finished its %s step", run_id, step)
        return
    step_fn()
    files.write_text(warehouse.spark, marker_path, "")
