"""Strict conversion of strings to the raw column types.

Spark's casts trim whitespace and accept partial dates, which would let malformed records through,
so each conversion validates the format first. Values that cannot be converted become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rpad,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import DecimalType, LongType, NumericType, TimestampNTZType

from ledgerlake.schemas import Field

_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME = r"\d{2}:\d{2}:\d{2}"
_RECORD_TIMESTAMP = rf"\A{_DATE}( {_TIME}(\.\d+)?)?\z"
_FEED_TIMESTAMP = rf"\A{_DATE} {_TIME}([+-]\d{{2}}:\d{{2}})?\z"

# Capture groups: sign, integer digits, fractional digits, exponent.
_NUMBER = r"\A([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\z"
_PLAIN_NUMBER = r"\A-?\d++(\.\d++)?\z"


def _parse_timestamp_seconds(text: Column, pattern: str) -> Column:
    return when(text.rlike(pattern), substring(text, 1, 19).try_cast("timestamp_ntz"))


def to_record_timestamp(text: Column) -> Column:
    """Parse a valid date with an optional time, truncating fractional seconds."""
    return _parse_timestamp_seconds(text, _RECORD_TIMESTAMP)


def to_feed_timestamp(text: Column) -> Column:
    """Parse a vendor timestamp as local time. The UTC offset is ignored to preserve the trading date."""
    return _parse_timestamp_seconds(text, _FEED_TIMESTAMP)


def to_money(text: Column, money_type: DecimalType) -> Column:
    """Parse a decimal literal and round it to cents, half away from zero."""
    # Zero out tiny values first so the cast does not have to expand an exponent such as e-999999999.
    is_negligible = F.abs(text.try_cast("double")) < 0.001
    normalized_text = when(is_negligible, lit("0")).otherwise(text)
    return (
        when(text.rlike(_PLAIN_NUMBER), text)
        .when(text.rlike(_NUMBER), normalized_text)
        .try_cast(money_type)
    )


def to_whole_number(text: Column) -> Column:
    """Parse a decimal literal as a bigint, truncating toward zero. Uses string operations to avoid precision loss."""
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, _NUMBER, group) for group in (1, 2, 3, 4)
    )
    decimal_position = length(integer_part) + coalesce(
        exponent.try_cast("double"), lit(0)
    )
    # Cap the padding: 20 digits beyond the input length already overflow a bigint.
    num_digits = greatest(least(decimal_position, length(text) + 20), lit(0)).cast(
        "int"
    )
    shifted = concat(
        sign, lit("0"), rpad(concat(integer_part, fraction), num_digits, lit("0"))
    )
    digits = when(text.rlike(_PLAIN_NUMBER), substring_index(text, ".", 1)).when(
        text.rlike(_NUMBER), shifted
    )
    return digits.try_cast("long")


def to_json_number(text: Column) -> Column:
    """Normalize a decimal literal to JSON number syntax without losing precision."""
    with_leading_digit = regexp_replace(text, r"\A([+-]?)\.", "$10.")
    return regexp_replace(with_leading_digit, r"\A\+?(-?)0*(?=\d)|\.(?!\d)", "$1")


def cast_to_field_type(text: Column, field: Field) -> Column:
    """Cast a string to the field's type, returning null if it is malformed or does not fit."""
    if isinstance(field.type, TimestampNTZType):
        return to_record_timestamp(text)
    if isinstance(field.type, DecimalType):
        return to_money(text, field.type)
    if isinstance(field.type, LongType):
        return to_whole_number(text)
    return (
        text
        if field.max_length is None
        else when(length(text) <= field.max_length, text)
    )


def is_value_present(text: Column, field: Field) -> Column:
    """Check that the value is not null. In numeric fields, NaN is also treated as missing."""
    if isinstance(field.type, NumericType):
        return text.isNotNull() & (text != "NaN")
    return text.isNotNull()
