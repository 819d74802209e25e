"""Tests comparing sliced windows with standard Spark windows under different kinds of data skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lag, lit, median

from ledgerlake.operators.bars import build_bar_revision_history
from ledgerlake.operators.market import compute_market_returns
from ledgerlake.operators.staging import clean_bars
from ledgerlake.toolkit.ordered import OrderedGroups
from ledgerlake.toolkit.skew import HOT_KEY_SETTING, HotKeys
from tests.builders import assert_same_rows, make_bar, collect_sorted_rows, table

NUM_ROWS = 1200


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows: a third share one key, a third are null-key duplicates, and the rest span many keys."""
    return spark.range(NUM_ROWS, numPartitions=5).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 101 END AS key",
        "IF(id % 3 = 2, 7, nullif(id % 37, 5)) AS at",
        "IF(id % 3 = 2, 1, IF(id % 37 < 9, NULL, id % 11 - 5)) AS amount",
    )


def test_only_frequent_keys_are_hot(skewed, hot_keys):
    hot_df = skewed.where(HotKeys.find(skewed, ["key"]).match())
    assert collect_sorted_rows(hot_df.select("key").distinct()) == [(None,), (-1,)]


def test_small_table_is_not_sliced(skewed):
    assert not OrderedGroups.of(skewed, ["key"], ["at"]).sliced


def test_sampling_detects_hot_key_with_default_threshold(spark):
    df = spark.range(600_000).selectExpr("IF(id % 3 = 0, -1, id) AS key")
    expected = [(-1, 3), (1, 1)]
    assert (
        collect_sorted_rows(
            df.where("key < 2")
            .select("key", HotKeys.find(df, ["key"]).salts())
            .distinct()
        )
        == expected
    )


def test_slice_size_is_bounded_for_hot_keys_and_duplicate_rows(skewed, hot_keys):
    slice_sizes = (
        OrderedGroups.of(skewed, ["key"], ["at", "amount"])
        .rows.groupBy("key", "_slice")
        .count()
    )
    max_slice_size, total_rows = slice_sizes.agg(F.max("count"), F.sum("count")).first()
    assert total_rows == NUM_ROWS
    assert max_slice_size < NUM_ROWS / 12


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("backwards", [False, True])
def test_running_totals_match_standard_window(skewed, hot_keys, keys, backwards):
    order_cols = ["at", "amount", "key"]
    groups = OrderedGroups.of(skewed, keys, order_cols)
    assert groups.sliced
    totals = (groups.reversed() if backwards else groups).running_sum(
        place=lit(1), total=col("amount")
    )
    actual = totals.regrouped(keys, ["place"]).running_max(peak=col("total")).to_frame()

    window = Window.partitionBy(*keys).orderBy(
        *map(desc if backwards else asc, order_cols)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    expected = skewed.withColumns(
        {
            "place": count("*").over(running_window),
            "total": F.sum("amount").over(running_window),
        }
    )
    expected = expected.withColumn(
        "peak", F.max("total").over(Window.partitionBy(*keys).orderBy("place"))
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("offset", [1, 3, 90])
def test_lag_crosses_slice_boundaries(skewed, hot_keys, offset):
    numbered = (
        OrderedGroups.of(skewed, ["key"], ["at", "amount"])
        .running_sum(place=lit(1))
        .ordered_by("place")
    )
    actual = numbered.lag("earlier", col("amount") * col("place"), offset).to_frame()
    lagged = lag(col("amount") * col("place"), offset).over(
        Window.partitionBy("key").orderBy("place")
    )
    assert_same_rows(actual, numbered.to_frame().withColumn("earlier", lagged))


def test_revision_history_collapses_consecutive_duplicates_for_hot_key(
    spark, configure
):
    closes = [10] * 25 + [11] * 30 + [10] * 5
    resent_bars = [
        make_bar("2024-01-02", "AAA", close, f"2024-01-03 02:{minute:02}:00")
        for minute, close in enumerate(closes)
    ]
    configure(HOT_KEY_SETTING, 1)
    history = build_bar_revision_history(
        clean_bars(table(spark, "raw_prices", resent_bars))
    )
    assert collect_sorted_rows(
        history, "version_no", "close_price", "valid_to", "is_current"
    ) == [
        (1, 10, "2024-01-03 02:25:00", False),
        (2, 11, "2024-01-03 02:55:00", False),
        (3, 10, None, True),
    ]


def test_daily_median_is_exact_when_sliced(spark, hot_keys):
    returns = spark.range(201).selectExpr(
        "current_date() - int(id % 2) AS price_date", "id * id / 8 AS daily_return"
    )
    expected = returns.groupBy("price_date").agg(
        median("daily_return").alias("market_return")
    )
    assert_same_rows(compute_market_returns(returns), expected)
