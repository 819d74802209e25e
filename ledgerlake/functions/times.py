"""Date and time arithmetic on TIMESTAMP_NTZ columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    date_trunc,
    floor,
    hour,
    lit,
    make_date,
    month,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    year,
)


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def ntz_to_instant(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to the TIMESTAMP type that watermarks require."""
    return timestamp_seconds((timestamp_ntz - _epoch()).cast("decimal(18,6)"))


def instant_to_utc_ntz(instant: Column) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(instant), _epoch())


def utc_now() -> Column:
    """Return the query or micro-batch start time as a UTC TIMESTAMP_NTZ, truncated to seconds."""
    return instant_to_utc_ntz(date_trunc("second", current_timestamp()))


def hour_start(timestamp_ntz: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour."""
    return timestamp_add("HOUR", hour(timestamp_ntz), day_start(timestamp_ntz))


def day_start(date_col: Column) -> Column:
    """Return the start of the day for a DATE or TIMESTAMP_NTZ."""
    return date_col.cast("date").cast("timestamp_ntz")


def month_number(date_col: Column) -> Column:
    """Return the number of calendar months since year 0, so consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for an index produced by `month_number`."""
    return make_date(floor(month_index / 12).cast("int"), month_index % 12 + 1, lit(1))
