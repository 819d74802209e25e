"""Shared DataFrame helpers for the corpus operators. Nothing here runs Python on an executor."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, shiftrightunsigned, struct, xxhash64

from ledgerlake.toolkit.files import work_folder
from ledgerlake.toolkit.joins import broadcast_if_small
from ledgerlake.toolkit.scratch import (
    truncate_lineage,
    get_scratch_dir,
    materialize_to_path,
)

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame in the shared scratch directory. Tables are deleted on exit."""
    with work_folder(spark, get_scratch_dir(spark)) as temp_dir:
        yield lambda df: materialize_to_path(df, f"{temp_dir}/{uuid.uuid4().hex}")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any columns with the same names."""
    temp_col = unique_column_name(df, "record")
    with_struct = df.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def document_key() -> Column:
    """Return a composite key of id and text hash, which identifies documents even if `doc_id` is null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def exclude_by_key(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join `docs` to the single-column `excluded_keys` on `key`. Broadcast a small key set to avoid a shuffle."""
    temp_col = unique_column_name(docs, "unwanted")
    keys_df = broadcast_if_small(truncate_lineage(excluded_keys.toDF(temp_col)))
    return docs.join(keys_df, key == col(temp_col), "left_anti")


def uniform(*values: Column | str) -> Column:
    """Hash `values` to a uniform number strictly between 0 and 1. The result is deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / float(2**52)
