"""Shared helpers for the built-in queries."""

from __future__ import annotations

import functools
from collections.abc import Callable
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType, IntegerType

from ledgerlake.operators.staging import clean_bars, clean_trades
from ledgerlake.schemas import BARS, RECORD_SCHEMAS, TRADES, RecordSchema
from ledgerlake.sources.inputs import InputTables

Arguments = ParamSpec("Arguments")

_OUTPUT_TYPE_CASTS = {DecimalType: "double", IntegerType: "long"}


def plain_numbers(
    query: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Cast a query's decimal columns to double and int columns to bigint. Money stays decimal until this last step."""

    @functools.wraps(query)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        df = query(*args, **kwargs)
        target_types = {
            field.name: _OUTPUT_TYPE_CASTS.get(type(field.dataType))
            for field in df.schema
        }
        return df.withColumns(
            {
                name: col(name).cast(dtype)
                for name, dtype in target_types.items()
                if dtype
            }
        )

    return wrapper


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_bars(InputTables(spark, data_dir).raw(BARS))


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trades(InputTables(spark, data_dir).raw(TRADES))


def read_raw(spark: SparkSession, data_dir: str) -> dict[RecordSchema, DataFrame]:
    return {
        layout: InputTables(spark, data_dir).raw(layout) for layout in RECORD_SCHEMAS
    }
