"""Forecast each ticker's next daily volume, as a reference for validating incoming bars."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    lag,
    lit,
    log,
    rint,
    sqrt,
)

from ledgerlake.learning.training import (
    HoldoutResult,
    report_holdout,
    build_training_set,
    with_features,
)
from ledgerlake.operators.bars import (
    TICKER_DAY_KEY,
    ticker_date_window,
    get_daily_closes,
)
from ledgerlake.toolkit.scratch import truncate_lineage

# Each feature is the mean log volume from this many bars back through the previous one.
_LOOKBACKS = {
    "past_week": -5,
    "past_month": -20,
    "whole_past": Window.unboundedPreceding,
}
FEATURES = tuple(_LOOKBACKS)


def build_volume_examples(bars: DataFrame) -> DataFrame:
    """Build one example per daily bar with positive volume, excluding each ticker's first such bar.

    The label and features are relative to the previous log volume, so one model works for tickers of any size.
    """
    log_volume = log("volume")
    prev_log_volume = lag(log_volume).over(ticker_date_window())
    means = {
        name: avg(log_volume).over(ticker_date_window().rowsBetween(start, -1))
        for name, start in _LOOKBACKS.items()
    }
    return (
        get_daily_closes(bars, "volume")
        .where(col("volume") > 0)
        .select(
            *TICKER_DAY_KEY,
            "volume",
            prev_log_volume.alias("previous"),
            (log_volume - prev_log_volume).alias("label"),
            *((mean - prev_log_volume).alias(name) for name, mean in means.items()),
        )
        .where(col("previous").isNotNull())
    )


def fit_volume_model(examples: DataFrame, model_path: str) -> None:
    estimator = LinearRegression(regParam=1e-4, solver="normal")
    estimator.fit(build_training_set(examples, FEATURES, [0.0])).save(
        f"{model_path}/model"
    )


def predict_volumes(examples: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted_volume` from the saved model, rounded to whole shares with a minimum of 1."""
    scored = LinearRegressionModel.load(f"{model_path}/model").transform(
        with_features(examples, FEATURES)
    )
    predicted_volume = greatest(
        rint(exp(col("previous") + col("prediction"))), lit(1.0)
    )
    return scored.select(*examples.columns, predicted_volume.alias("predicted_volume"))


def evaluate_volume_model(
    bars: DataFrame, test_from: dt.date, model_path: str
) -> HoldoutResult:
    """Train on dates before `test_from` and evaluate on the rest. The baseline predicts the previous volume."""
    examples = truncate_lineage(build_volume_examples(bars))
    fit_volume_model(examples.where(col("price_date") < test_from), model_path)
    predictions = predict_volumes(
        examples.where(col("price_date") >= test_from), model_path
    )
    metrics_df = predictions.agg(
        count("*").alias("examples"),
        sqrt(avg(log(col("predicted_volume") / col("volume")) ** 2)).alias("log_error"),
        sqrt(avg(col("label") ** 2)).alias("baseline_log_error"),
    )
    return report_holdout(
        predictions.select(*TICKER_DAY_KEY, "volume", "predicted_volume"),
        metrics_df,
        model_path,
    )
