"""Incremental load operations: high-water mark filtering, upserts, drift detection and schema evolution."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, lit, month, xxhash64, year
from pyspark.sql.types import StructType

from ledgerlake.functions.money import zero_if_null
from ledgerlake.toolkit.joins import skew_safe_join


def filter_after_high_water_mark(
    raw: DataFrame, high_water_mark: dt.date | None, lookback_days: int = 0
) -> DataFrame:
    """Return raw rows dated strictly after the high-water mark minus the lookback, or all rows if there is no mark.

    Spark cannot skip Parquet row groups on a TIMESTAMP_NTZ column, so landed tables also store a `day` date
    column and are partitioned by `month`. When those columns exist, old data is pruned from the scan.
    """
    if high_water_mark is None:
        return raw
    cutoff_date = date_sub(lit(high_water_mark), lookback_days)
    if {"day", "month"} <= set(raw.columns):
        cutoff_month = year(cutoff_date) * 100 + month(cutoff_date)
        return raw.where((col("month") >= cutoff_month) & (col("day") > cutoff_date))
    return raw.where(col("date").cast("date") > cutoff_date)


def anti_join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` whose key is not in `right`, using null-safe equality."""
    return skew_safe_join(
        left, right.select(*key).distinct(), key, "left_anti", null_safe=True
    )


def upsert(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all batch rows plus the target rows whose key is not in the batch.

    Neither side is deduplicated, because two legitimate trades can share a key.
    """
    return anti_join_null_safe(target, batch, key).unionByName(batch)


def find_drifted_days(
    stored: DataFrame, fresh: DataFrame, date_column: str
) -> DataFrame:
    """Return the days in `fresh` whose rows differ from `stored`, with the row count of each side.

    Days are compared by checksum (a sum of row hashes), so only aggregates are shuffled.
    """

    def compute_daily_checksums(df: DataFrame, prefix: str) -> DataFrame:
        row_hash = xxhash64(
            *fresh.columns, *(col(name).isNull() for name in fresh.columns)
        )
        checksum = F.sum(row_hash.cast("decimal(19,0)")).alias(f"{prefix}_checksum")
        return df.groupBy(col(date_column).alias("day")).agg(
            count("*").alias(f"{prefix}_rows"), checksum
        )

    return (
        compute_daily_checksums(fresh, "fresh")
        .join(compute_daily_checksums(stored, "stored"), "day", "left")
        .where(~col("fresh_checksum").eqNullSafe(col("stored_checksum")))
        .select("day", zero_if_null("stored_rows").alias("stored_rows"), "fresh_rows")
    )


@dataclass(frozen=True)
class ColumnChanges:
    added: list[str]
    removed: list[str]
    retyped: list[str]

    def __bool__(self) -> bool:
        return bool(self.added or self.removed or self.retyped)


def diff_columns(stored_schema: StructType, model_schema: StructType) -> ColumnChanges:
    """Return the columns added, removed or retyped in the model schema relative to the stored schema."""
    old_types, new_types = (
        {field.name: field.dataType for field in schema}
        for schema in (stored_schema, model_schema)
    )
    return ColumnChanges(
        added=[name for name in new_types if name not in old_types],
        removed=[name for name in old_types if name not in new_types],
        retyped=[
            name
            for name in new_types
            if name in old_types and old_types[name] != new_types[name]
        ],
    )


def align_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.select(
        *(
            (col(f.name) if f.name in existing_columns else lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema
        )
    )
