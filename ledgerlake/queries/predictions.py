"""Queries that train, save and apply the machine learning models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.learning import (
    bar_anomalies,
    recommendations,
    segments,
    trade_side,
    volume,
)
from ledgerlake.queries.common import plain_numbers, read_bars, read_trades
from ledgerlake.toolkit.scratch import new_scratch_path

# Models are trained on data before this date and tested on the rest.
HOLDOUT_START = dt.date(2024, 10, 1)


@plain_numbers
def trade_side_model(
    spark: SparkSession, data_dir: str, test_from: dt.date = HOLDOUT_START
) -> DataFrame:
    """Predict the probability of a net purchase for each position and trading day in the holdout set."""
    trades = read_trades(spark, data_dir)
    bars = read_bars(spark, data_dir)
    return trade_side.evaluate_side_model(
        trades, bars, test_from, new_scratch_path(spark, "trade-side")
    ).predictions


@plain_numbers
def volume_forecast(
    spark: SparkSession, data_dir: str, test_from: dt.date = HOLDOUT_START
) -> DataFrame:
    """Forecast the volume of each bar in the holdout set."""
    bars = read_bars(spark, data_dir)
    return volume.evaluate_volume_model(
        bars, test_from, new_scratch_path(spark, "volume")
    ).predictions


@plain_numbers
def ticker_recommendations(
    spark: SparkSession, data_dir: str, test_from: dt.date = HOLDOUT_START
) -> DataFrame:
    """Recommend five new tickers to each user with a purchase in the training period."""
    trades = read_trades(spark, data_dir)
    return recommendations.evaluate_recommender(
        trades, test_from, new_scratch_path(spark, "recommender")
    ).predictions


@plain_numbers
def trader_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's trading profile and assign it to one of four segments."""
    return segments.segment_traders(
        read_trades(spark, data_dir), new_scratch_path(spark, "segments")
    )


@plain_numbers
def bar_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid bar by its distance from the ticker's baseline."""
    return bar_anomalies.detect_bar_anomalies(
        read_bars(spark, data_dir), new_scratch_path(spark, "bar-norms")
    )
