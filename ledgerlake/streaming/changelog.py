"""Changelog storage for streaming aggregates, with write cost proportional to batch size rather than table size.

Each micro-batch appends its updated rows, tagged with the batch ID, and reads return the latest row per
key. Rows hold absolute totals rather than deltas, so replaying a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.sources.warehouse import Table, Warehouse
from ledgerlake.streaming.control import start_foreach_batch

_BATCH_COLUMN = "_batch"


@dataclass(frozen=True)
class Changelog:
    """A table of row versions per `key`, compacted every `compact_every` batches to drop superseded versions."""

    table: Table
    key: Sequence[str]
    compact_every: int = 100

    def start(
        self, warehouse: Warehouse, totals: DataFrame, interval_seconds: float | None
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            warehouse.recover(self.table)
            warehouse.append(
                self.table,
                batch_df.withColumn(_BATCH_COLUMN, lit(batch_id).cast("long")),
            )
            if (batch_id + 1) % self.compact_every == 0:
                warehouse.overwrite(self.table, self._newest(warehouse))

        return start_foreach_batch(
            warehouse, self.table, totals, process_batch, interval_seconds
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(warehouse).drop(_BATCH_COLUMN)

    def _newest(self, warehouse: Warehouse) -> DataFrame:
        versions = warehouse.read(self.table)
        latest_values = (
            max_by(name, _BATCH_COLUMN).alias(name)
            for name in versions.columns
            if name not in self.key
        )
        return versions.groupBy(*self.key).agg(*latest_values)
