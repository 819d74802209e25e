"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Columns rounded to six decimal places after floating-point arithmetic may differ by 1e-6.
_SIX_DECIMAL_COLUMNS = {"spread", "realized_pnl"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
    return connection


def _sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        # Round floats and compare them last so that floating-point error does not reorder rows.
        floats = [
            f"{round(value, 4) + 0.0:.4f}" for value in row if isinstance(value, float)
        ]
        return [
            "" if isinstance(value, float) else repr(value) for value in row
        ] + floats

    return sorted(
        (tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in rows),
        key=sort_key,
    )


def _values_match(column: str, actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual,
            expected,
            rel_tol=1e-12,
            abs_tol=1.1e-6 if column in _SIX_DECIMAL_COLUMNS else 1e-9,
        )
    return actual == expected


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that `df` has the same columns and rows as the DuckDB query result, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        cursor = connection.execute(sql)
        columns = [description[0] for description in cursor.description]
        expected = _sort_rows(cursor.fetchall())
    actual = _sort_rows(df.collect())
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, columns, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    return len(actual)
