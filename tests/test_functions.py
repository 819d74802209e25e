"""Tests for column expressions, using Python's exact arithmetic as the reference."""

import datetime as dt
import json
import math
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_seconds

from ledgerlake.functions import conversion, times
from ledgerlake.functions.money import growth_factor, prorate, rounded_ratio
from ledgerlake.schemas import PRICE
from tests.builders import make_df

hypothesis_settings = settings(
    max_examples=15, deadline=None, derandomize=True, database=None
)

fraction_strategy = st.tuples(
    st.integers(-(10**12), 10**12), st.integers(-(10**9), 10**9)
)
numeric_literal_strategy = st.from_regex(
    r"[+-]?([0-9]{1,21}\.?[0-9]{0,25}|\.[0-9]{1,25})([eE][+-]?[0-2]?[0-9])?",
    fullmatch=True,
)
EDGE_CASE_LITERALS = [
    "1.005",
    "-1.005",
    "1.00499999999999999999999",
    "0.99999999999999999999999",
    "99999999.994",
    "99999999.995",
    "9223372036854775807.9",
    "9223372036854775808",
    "-9.223372036854775808e18",
    "0e50",
    "0.00000000000000000000000123e25",
]
INVALID_NUMERIC_LITERALS = [
    "",
    " 5",
    "5 ",
    "5\n",
    "1,204.50",
    "0x10",
    "1e",
    "e5",
    ".",
    "-",
    "1d",
    "1_0",
    "Infinity",
    "NaN",
    "５",
]


def evaluate(spark, inputs, transform):
    return [
        row[0]
        for row in make_df(spark, text=inputs)
        .select(transform(F.col("text")))
        .collect()
    ]


def round_half_away_from_zero(value: Fraction, scale: int) -> Fraction:
    magnitude = Fraction(math.floor(abs(value) * 10**scale + Fraction(1, 2)), 10**scale)
    return magnitude if value >= 0 else -magnitude


@hypothesis_settings
@given(st.lists(fraction_strategy, min_size=20), st.integers(0, 4))
@example([(1, 8), (-1, 8), (1, -8), (5, 0), (124_999_999_999, 10**12)], 2)
def test_rounded_ratio_is_exact(spark, pairs, scale):
    numerators, denominators = map(list, zip(*pairs))
    ratios = make_df(spark, top=numerators, bottom=denominators).select(
        rounded_ratio(F.col("top"), F.col("bottom"), scale),
        rounded_ratio(
            F.col("top").cast("decimal(38,4)"),
            F.col("bottom").cast("decimal(36,2)"),
            scale,
        ),
    )
    expected = [
        round_half_away_from_zero(Fraction(a, b), scale) if b else None
        for a, b in pairs
    ]
    assert [tuple(row) for row in ratios.collect()] == list(zip(expected, expected))


def test_prorate_is_exact_for_rounding_ties_and_beyond_bigint_range(spark):
    cases = [
        (1, 1, 2),
        (-1, 1, 2),
        (3, 1, -2),
        (7, 1, 3),
        (-8, 1, 3),
        (10**15 + 1, 10**15, 2 * 10**15),
        (5, 5, 0),
    ]
    amounts, numerators, denominators = map(list, zip(*cases))
    prorated = prorate(F.col("a"), F.col("p"), F.col("w"))
    for base in (0, -9, 9):
        rounded_df = make_df(spark, a=amounts, p=numerators, w=denominators).select(
            F.round(base + prorated)
        )
        expected = [
            round_half_away_from_zero(base + Fraction(a * p, w), 0) if w else None
            for a, p, w in cases
        ]
        assert [row[0] for row in rounded_df.collect()] == expected


@hypothesis_settings
@given(st.lists(numeric_literal_strategy, min_size=10, max_size=30))
@example(EDGE_CASE_LITERALS)
def test_numeric_literals_convert_without_intermediate_precision_loss(spark, literals):
    values = [Fraction(Decimal(text)) for text in literals]
    rounded_amounts = [round_half_away_from_zero(value, 2) for value in values]
    assert evaluate(spark, literals, lambda col: conversion.to_money(col, PRICE)) == [
        amount if abs(amount) < 10**8 else None for amount in rounded_amounts
    ]
    assert evaluate(spark, literals, conversion.to_whole_number) == [
        int(value) if -(2**63) <= int(value) < 2**63 else None for value in values
    ]
    json_numbers = evaluate(spark, literals, conversion.to_json_number)
    assert [json.loads(text, parse_float=Decimal) for text in json_numbers] == values


@pytest.mark.parametrize(
    "convert", [conversion.to_whole_number, lambda col: conversion.to_money(col, PRICE)]
)
def test_conversion_handles_extreme_exponents_and_invalid_literals(spark, convert):
    extreme_literals = ["1e-999999999", "0e999999999", "1e999999999", "1e99999999999"]
    assert evaluate(spark, extreme_literals, convert) == [0, 0, None, None]
    assert evaluate(spark, INVALID_NUMERIC_LITERALS, convert) == [None] * len(
        INVALID_NUMERIC_LITERALS
    )


def test_record_timestamp_rejects_invalid_or_incomplete_input(spark):
    valid_inputs = ["2024-02-29", "2024-03-10 02:30:00", "2024-03-10 02:30:00.999"]
    assert list(
        map(str, evaluate(spark, valid_inputs, conversion.to_record_timestamp))
    ) == [
        "2024-02-29 00:00:00",
        "2024-03-10 02:30:00",
        "2024-03-10 02:30:00",
    ]
    invalid_inputs = ["2023-02-29", "2024-3-1", "2024-03", "0000-01-01", " 2024-03-01"]
    invalid_inputs += [
        "2024-03-01T10:00:00",
        "2024-03-01 23:59:60",
        "2024-03-01 24:00:00",
        "2024-03-01 10:00",
    ]
    assert evaluate(spark, invalid_inputs, conversion.to_record_timestamp) == [
        None
    ] * len(invalid_inputs)


def test_feed_timestamp_ignores_utc_offset(spark):
    inputs = [
        "2024-01-02 00:00:00+09:00",
        "2024-01-02 00:00:00-05:00",
        "2024-01-02 00:00:00",
        "2024-01-02",
    ]
    assert evaluate(spark, inputs, conversion.to_feed_timestamp) == [
        *[dt.datetime(2024, 1, 2)] * 3,
        None,
    ]


def test_time_arithmetic_ignores_session_timezone_dst_gap(spark):
    dst_gap_ts = lit("2024-03-10 02:30:00").cast("timestamp_ntz")
    instant = times.ntz_to_instant(dst_gap_ts)
    derived_cols = (
        times.hour_start(dst_gap_ts),
        unix_seconds(instant),
        times.instant_to_utc_ntz(instant),
    )
    row = spark.range(1).select(*derived_cols).first()
    expected = dt.datetime(2024, 3, 10, 2, 30)
    assert tuple(row) == (
        expected.replace(minute=0),
        expected.replace(tzinfo=dt.timezone.utc).timestamp(),
        expected,
    )


def test_growth_factor_is_identical_for_equal_price_ratios(spark):
    prices = spark.range(1, 500).selectExpr("id * 0.11 AS new", "id * 0.10 AS old")
    assert (
        prices.select(growth_factor(F.col("new"), F.col("old"))).distinct().count() == 1
    )
