"""Incremental table updates. Each operation is idempotent."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr
from pyspark.sql.types import StructType

from ledgerlake.operators.merging import (
    ColumnChanges,
    diff_columns,
    align_columns,
    upsert,
    anti_join_null_safe,
)
from ledgerlake.sources.warehouse import Table, Warehouse
from ledgerlake.toolkit.joins import broadcast_if_small, skew_safe_join
from ledgerlake.toolkit.scratch import persisted

log = logging.getLogger(__name__)


def get_high_water_mark(
    warehouse: Warehouse, table: Table, date_column: str
) -> dt.date | None:
    """Return the latest date in a table partitioned by month, reading only the latest non-empty partition."""
    for month in reversed(warehouse.partitions(table)):
        if (
            max_date := warehouse.read(table, [month])
            .agg(F.max(date_column))
            .first()[0]
        ):
            return max_date
    return None


def sync_columns(
    warehouse: Warehouse, table: Table, target_schema: StructType
) -> ColumnChanges:
    """Rewrite the table's existing rows to match `target_schema` if the columns differ. Added columns are null."""
    warehouse.recover(table)
    changes = diff_columns(warehouse.schema(table), target_schema)
    if changes:
        log.info("Rewriting %s: %s", table.name, changes)
        warehouse.overwrite(table, align_columns(warehouse.read(table), target_schema))
    return changes


def _get_affected_partitions(table: Table, batch: DataFrame) -> list[int]:
    return batch.agg(collect_set(expr(table.partitioning.expression))).first()[0]


def merge_into(
    warehouse: Warehouse,
    table: Table,
    batch: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the affected partitions with `merge_fn(existing_rows, batch)`. Other partitions are not read.

    Most batch rows usually belong to new partitions. These have no existing data to lose, so their rows are written
    once, directly to the table. `merge_fn` must not duplicate a batch row that is already stored.
    """
    warehouse.recover(table)
    if not warehouse.exists(table):
        warehouse.overwrite(table, table.gather(batch))
    elif table.partitioning is None:
        warehouse.overwrite(table, merge_fn(warehouse.read(table), batch))
    else:
        with persisted(batch):
            affected_partitions = set(_get_affected_partitions(table, batch))
            existing_partitions = sorted(
                affected_partitions.intersection(warehouse.partitions(table))
            )
            in_existing_partition = expr(table.partitioning.expression).isin(
                *existing_partitions
            )
            if existing_partitions:
                warehouse.rewrite(
                    table,
                    merge_fn(
                        warehouse.read(table, existing_partitions),
                        batch.where(in_existing_partition),
                    ),
                )
            if affected_partitions.difference(existing_partitions):
                warehouse.append(
                    table, table.gather(batch.where(~in_existing_partition))
                )


def upsert_into(
    warehouse: Warehouse, table: Table, batch: DataFrame, key: Sequence[str]
) -> None:
    """Upsert the batch, replacing all existing rows with a matching key. The key must determine the partition."""
    merge_into(warehouse, table, batch, partial(upsert, key=key))


def insert_new_keys(
    warehouse: Warehouse, table: Table, batch: DataFrame, key: Sequence[str]
) -> None:
    """Append the batch rows whose key is not in the table yet. The key must determine the partition.

    The keys of a small batch are broadcast, so existing rows are scanned without a shuffle.
    """
    if not warehouse.exists(table):
        warehouse.overwrite(table, table.gather(batch))
        return
    with persisted(batch):
        if affected_partitions := _get_affected_partitions(table, batch):
            existing_rows = warehouse.read(table, affected_partitions)
            batch_keys = broadcast_if_small(batch.select(*key))
            matched_rows = skew_safe_join(
                existing_rows, batch_keys, key, "left_semi", null_safe=True
            )
            warehouse.append(
                table, table.gather(anti_join_null_safe(batch, matched_rows, key))
            )
