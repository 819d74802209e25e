"""Parquet tables organized in layers (raw, staging, marts, live) under one root directory."""

from __future__ import annotations

import json
import secrets
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.streaming import DataStreamWriter

from ledgerlake.toolkit import files
from ledgerlake.toolkit.scratch import get_scratch_dir

_SLOTS = ("a", "b")

# Wide decimals are mostly padding, which zstd compresses much better than the default codec.
_COMPRESSION = "zstd"


@dataclass(frozen=True)
class Partitioning:
    """A partition column derived from an integer SQL expression, which must have low cardinality."""

    column: str
    expression: str


def partition_by_month(date_column: str) -> Partitioning:
    """Partition by calendar month, e.g. month=202401. Null dates go to month=0."""
    return Partitioning(
        "month", f"coalesce(year({date_column}) * 100 + month({date_column}), 0)"
    )


def partition_by_day(date_column: str) -> Partitioning:
    """Partition by calendar day, e.g. day=20240131. Null dates go to day=0."""
    return Partitioning(
        "day",
        f"{partition_by_month(date_column).expression} * 100 + coalesce(day({date_column}), 0)",
    )


@dataclass(frozen=True)
class Table:
    layer: str
    name: str
    partitioning: Partitioning | None = None

    def place(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Add the table's partition column, if any, and return the DataFrame and the columns to partition by."""
        if self.partitioning is None:
            return df, []
        column = self.partitioning.column
        return df.withColumn(column, expr(self.partitioning.expression)), [column]

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance shuffled rows by partition column to avoid writing a small file per task and partition.

        Rebalancing merges small partitions and splits large ones. It is unnecessary for rows that are
        still in ingestion order.
        """
        partitioned_df, partition_columns = self.place(df)
        return (
            partitioned_df.hint("rebalance", *partition_columns).drop(
                *partition_columns
            )
            if partition_columns
            else df
        )


@dataclass(frozen=True, order=True)
class _Version:
    """Version metadata for one of a table's two directories. Version 0 means no committed data."""

    number: int
    path: str
    schema: StructType | None = None


class Warehouse:
    """Reads and writes tables under `root`. Each table supports one writer at a time.

    Each table has two directories, and an overwrite targets the inactive one. That directory becomes active only
    once it has a metadata file with the schema and a higher version number, so a failed write leaves the last
    committed version intact, and an empty table stays readable. `prefix` is prepended to the catalog namespaces
    so that several warehouses can share a session.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix

    @staticmethod
    def scratch(spark: SparkSession) -> ScratchWarehouse:
        """Create an empty warehouse in the shared scratch directory."""
        return ScratchWarehouse(spark)

    def path(self, table: Table) -> str:
        """Return the table's active data directory."""
        return self._versions(table)[0].path

    def progress_path(self, table: Table) -> str:
        """Return the checkpoint location of the stream that writes the table."""
        return f"{self.root}/progress/{table.layer}/{table.name}"

    def exists(self, table: Table) -> bool:
        return self._versions(table)[0].number > 0

    def schema(self, table: Table) -> StructType:
        return self._current(table).schema

    def read(self, table: Table, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read the table, optionally restricted to the given partitions."""
        df = self.read_partitioned(table, partitions)
        return df.drop(table.partitioning.column) if table.partitioning else df

    def read_partitioned(
        self, table: Table, partitions: Sequence[int] | None = None
    ) -> DataFrame:
        """Like `read`, but keep the partition column so that filters on it can prune partitions.

        For a streaming sink table, filter on that column: passing `partitions` would bypass the sink's metadata log.
        """
        current = self._current(table)
        reader = self.spark.read.schema(_get_storage_schema(table, current.schema))
        if partitions is None:
            return reader.parquet(current.path)
        # Explicit partition paths avoid listing the files of every other partition.
        column = table.partitioning.column
        existing_partitions = sorted(
            set(partitions).intersection(self.partitions(table))
        )
        paths = [
            f"{current.path}/{column}={partition}" for partition in existing_partitions
        ] or [current.path]
        return (
            reader.option("basePath", current.path)
            .parquet(*paths)
            .where(col(column).isin(*partitions))
        )

    def partitions(self, table: Table) -> list[int]:
        """List a partitioned table's partition values on disk, in ascending order."""
        partition_prefix = f"{table.partitioning.column}="
        names = files.children(self.spark, self.path(table))
        return sorted(
            int(name.removeprefix(partition_prefix))
            for name in names
            if name.startswith(partition_prefix)
        )

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Replace the table's contents with `df` once it is fully written. `df` may read from the same table."""
        self.recover(table)
        current, inactive = self._versions(table)
        self._writer(table, df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(inactive.path)
        self._publish(_Version(current.number + 1, inactive.path, df.schema))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without modifying existing files, creating the table if needed."""
        if not self.exists(table):
            self.overwrite(table, df)
            return
        # The output committer commits every finished task under its attempt ID, including those left by a
        # killed run. A unique attempt ID keeps this write from committing that stale output.
        attempt_options = {
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31)
        }
        self._writer(table, df).options(**attempt_options).mode("append").parquet(
            self.path(table)
        )

    def append_stream(self, table: Table, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends each row of a stream exactly once, across restarts.

        Readers only see files listed in the sink's metadata log, and the checkpoint is committed after that log.
        """
        if not self.exists(table):
            self._publish(_Version(1, self.path(table), df.schema))
        partitioned_df, partition_columns = table.place(df)
        writer = partitioned_df.writeStream.format("parquet").partitionBy(
            *partition_columns
        )
        return writer.options(
            path=self.path(table), checkpointLocation=self.progress_path(table)
        )

    def rewrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, where `df` is derived from the same table.

        Spark replaces partitions one at a time, so a crash midway could lose the only copy of a
        row. The new data is therefore staged and recorded in a journal first, which `recover`
        uses to complete an interrupted overwrite.
        """
        with files.work_folder(self.spark, f"{self.root}/rewrites") as staging_path:
            df.write.mode("append").parquet(staging_path)
            files.write_text(self.spark, self._journal_path(table), staging_path)
            self.recover(table)

    def recover(self, table: Table) -> None:
        """Complete the table's pending rewrite, if any."""
        if staging_path := files.read_text(self.spark, self._journal_path(table)):
            self._replace(
                table,
                table.gather(
                    self.spark.read.schema(self.schema(table)).parquet(staging_path)
                ),
            )
            files.write_text(self.spark, self._journal_path(table), "")

    def sql_name(self, table: Table) -> str:
        """Return the SQL name the table is registered under, e.g. marts.dim_users."""
        return f"{self.prefix}{table.layer}.{table.name}"

    def register(self, table: Table) -> None:
        """Register the table's current version in the catalog as an external table."""
        catalog = self.spark.catalog
        name = self.sql_name(table)
        current = self._current(table)
        namespace = f"{self.prefix}{table.layer}"
        layer_path = f"{self.root}/{table.layer}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION :path",
            {"path": layer_path},
        )
        if catalog.tableExists(name):
            if catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} is taken by a table that the catalog owns; use another prefix"
                )
            self.spark.sql(f"DROP TABLE {name}")
        partition_clause = (
            f"PARTITIONED BY ({table.partitioning.column})"
            if table.partitioning
            else ""
        )
        columns_ddl = _get_storage_schema(table, current.schema).toNullable().toDDL()
        self.spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_clause} LOCATION :path",
            {"path": current.path},
        )
        if table.partitioning:
            catalog.recoverPartitions(name)

    def _replace(self, table: Table, df: DataFrame) -> None:
        writer = self._writer(table, df).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path(table))

    @staticmethod
    def _writer(table: Table, df: DataFrame) -> DataFrameWriter:
        partitioned_df, partition_columns = table.place(df)
        return partitioned_df.write.option("compression", _COMPRESSION).partitionBy(
            *partition_columns
        )

    def _versions(self, table: Table) -> list[_Version]:
        """Return the active version followed by the inactive one."""
        slot_paths = (
            f"{self.root}/{table.layer}/{table.name}/{slot}" for slot in _SLOTS
        )
        return sorted(map(self._version_in, slot_paths), reverse=True)

    def _version_in(self, slot_path: str) -> _Version:
        try:
            metadata = json.loads(
                files.read_text(self.spark, f"{slot_path}/_version.json")
            )
        except json.JSONDecodeError:
            return _Version(0, slot_path)
        return _Version(
            metadata["number"], slot_path, StructType.fromJson(metadata["schema"])
        )

    def _publish(self, version: _Version) -> None:
        metadata = {"number": version.number, "schema": version.schema.jsonValue()}
        files.write_text(
            self.spark, f"{version.path}/_version.json", json.dumps(metadata)
        )

    def _current(self, table: Table) -> _Version:
        current = self._versions(table)[0]
        if not current.number:
            raise FileNotFoundError(
                f"There is no table {table.layer}.{table.name} under {self.root}"
            )
        return current

    def _journal_path(self, table: Table) -> str:
        return f"{self.root}/rewrites/{table.layer}.{table.name}.pending"


class ScratchWarehouse(Warehouse):
    """A temporary warehouse. Tables are registered as temporary views, so nothing persists in the catalog.

    Calling `release` or exiting a `with` block removes the views and files, invalidating DataFrames read from them.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._folder = files.ManagedFolder(spark, get_scratch_dir(spark))
        self._views = set()
        super().__init__(
            spark, self._folder.path, prefix=f"scratch_{secrets.token_hex(6)}_"
        )

    def sql_name(self, table: Table) -> str:
        return f"{self.prefix}{table.layer}_{table.name}"

    def register(self, table: Table) -> None:
        self.read(table).createOrReplaceTempView(self.sql_name(table))
        self._views.add(self.sql_name(table))

    def release(self) -> None:
        for view in self._views:
            self.spark.catalog.dropTempView(view)
        self._folder.remove()

    def __enter__(self) -> ScratchWarehouse:
        return self

    def __exit__(self, *_: object) -> None:
        self.release()


def _get_storage_schema(table: Table, schema: StructType) -> StructType:
    partition_fields = (
        [StructField(table.partitioning.column, IntegerType())]
        if table.partitioning
        else []
    )
    return StructType(schema.fields + partition_fields)
