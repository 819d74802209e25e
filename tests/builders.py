"""Helpers for building small test DataFrames and collecting results."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.awkward_data import SCHEMAS

DEFAULT_INGESTION_DATE = "2024-06-01"


def _coerce_value(cell: object, arrow_type: pa.DataType) -> object:
    if pa.types.is_timestamp(arrow_type) and isinstance(cell, str):
        return dt.datetime.fromisoformat(cell)
    return (
        Decimal(str(cell))
        if pa.types.is_decimal(arrow_type) and cell is not None
        else cell
    )


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame with an input table's schema. Timestamps may be ISO strings and decimals plain numbers."""
    schema = pa.schema(SCHEMAS[name])
    records = [
        {
            field.name: _coerce_value(cell, field.type)
            for field, cell in zip(schema, row)
        }
        for row in rows
    ]
    ddl_schema = ", ".join(
        f"{field.name} {_to_spark_type(field.type)}" for field in schema
    )
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl_schema)


def _to_spark_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_decimal(arrow_type):
        return f"decimal({arrow_type.precision},{arrow_type.scale})"
    return {"timestamp[us]": "timestamp_ntz", "int64": "long"}.get(
        str(arrow_type), str(arrow_type)
    )


def make_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def make_bar(
    day: str,
    ticker: str | None,
    close: float | None,
    landed: str = DEFAULT_INGESTION_DATE,
    volume: int | None = 100,
) -> tuple:
    """Build a raw price bar with all OHLC prices set to `close`. `landed` is the ingestion time."""
    return (day, ticker, close, close, close, close, volume, landed)


def make_trade(
    event_time: str,
    user_id: str,
    ticker: str,
    shares: int,
    price: float = 10,
    landed: str = DEFAULT_INGESTION_DATE,
) -> tuple:
    """Build a raw trade: a BUY if `shares` is positive, otherwise a SELL. `landed` is the ingestion time."""
    return (
        event_time,
        user_id,
        ticker,
        abs(shares),
        price,
        "BUY" if shares > 0 else "SELL",
        abs(shares) * price,
        landed,
    )


def csv_lines(spark: SparkSession, **files: Sequence[str]) -> DataFrame:
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return table(spark, "price_csv", rows)


def _normalize_value(cell: object) -> object:
    if isinstance(cell, Decimal):
        return float(cell)
    return str(cell) if isinstance(cell, dt.date) else cell


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in ascending order, nulls first, with dates as strings and decimals as floats."""
    rows = (
        tuple(map(_normalize_value, row))
        for row in df.select(*(columns or ["*"])).collect()
    )
    return sorted(rows, key=lambda row: [(cell is not None, cell) for cell in row])


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert Counter(actual.collect()) == Counter(
        expected.select(*actual.columns).collect()
    )


def to_local_path(path: str) -> Path:
    """Convert a warehouse URI to a local filesystem path."""
    return Path(urlparse(path).path)
