"""Intermediate storage that outlives any executor: the shared folder in `spark.checkpoint.dir`."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.toolkit import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared checkpoint directory, setting it up if needed.

    `spark.checkpoint.dir` is optional only in local mode, where all executors share a filesystem.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _setup_lock:
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir
            and not current_dir.startswith(files.qualify_path(spark, configured_dir))
        ):
            sc.setCheckpointDir(configured_dir or _create_local_scratch_dir(sc.master))
        return sc.getCheckpointDir()


def _create_local_scratch_dir(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return tempfile.mkdtemp(prefix="ledgerlake-")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Write a reliable checkpoint eagerly and return a DataFrame that reads from it."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def pin_partitioning(rows: DataFrame) -> DataFrame:
    """Preserve the current partitioning for all downstream uses without materializing the DataFrame."""
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.rdd(), rows._jdf.schema()), spark
    )


def materialize_to_path(rows: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame to a new path as Parquet and read it back.

    A checkpoint inherits the size estimate of its upstream plan, and in iterative joins those estimates
    multiply until query planning stalls. Reading from files resets the estimate to the actual size.
    """
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache a DataFrame for several writes. Lineage is kept, so executor loss only causes recomputation."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
