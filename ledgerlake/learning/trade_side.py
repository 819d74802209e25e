"""Predict whether a user is a net buyer of a ticker on a day they trade it."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, log, when

from ledgerlake.functions.money import zero_if_null
from ledgerlake.functions.sides import BUY, has_valid_side, signed_shares
from ledgerlake.learning.training import (
    HoldoutResult,
    report_holdout,
    build_training_set,
    with_features,
)
from ledgerlake.operators.positions import POSITION_KEY
from ledgerlake.operators.signals import compute_daily_signals
from ledgerlake.toolkit.joins import skew_safe_join
from ledgerlake.toolkit.scratch import truncate_lineage

FEATURES = ("below_average", "holds", "holds_below_average", "habit")

# Decimal places kept in probabilities; rounds away coefficient noise from distributed summation order.
_PROBABILITY_PLACES = 6


def build_side_examples(trades_df: DataFrame, bars_df: DataFrame) -> DataFrame:
    """Build one example per position and trade date with a bar. Features use that day's close but only earlier trades.

    `habit` is the log-odds of net buying on the position's earlier days on the same side of the moving average.
    """
    signals_df = compute_daily_signals(bars_df).select(
        "ticker",
        col("price_date").alias("trade_day"),
        (col("signal") == BUY).alias("below"),
    )
    net_shares_df = (
        trades_df.where(has_valid_side())
        .groupBy(*POSITION_KEY, col("transaction_date").alias("trade_day"))
        .agg(F.sum(signed_shares()).alias("net_shares"))
    )
    daily_df = skew_safe_join(
        net_shares_df, signals_df, ["ticker", "trade_day"], "left"
    )
    history_window = (
        Window.partitionBy(*POSITION_KEY)
        .orderBy("trade_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_below_average = col("below")
    is_net_buyer = col("net_shares") > 0
    holds_shares = zero_if_null(F.sum("net_shares").over(history_window)) > 0

    def log_odds(condition: Column) -> Column:
        buy_days, non_buy_days = (
            count(when(condition & outcome, 1)).over(history_window)
            for outcome in (is_net_buyer, ~is_net_buyer)
        )
        return log((buy_days + 1) / (non_buy_days + 1))

    return daily_df.select(
        *POSITION_KEY,
        "trade_day",
        is_net_buyer.alias("net_buyer"),
        is_net_buyer.cast("double").alias("label"),
        is_below_average.cast("double").alias("below_average"),
        holds_shares.cast("double").alias("holds"),
        (holds_shares & is_below_average).cast("double").alias("holds_below_average"),
        when(is_below_average, log_odds(is_below_average))
        .otherwise(log_odds(~is_below_average))
        .alias("habit"),
    ).where(col("below_average").isNotNull())


def fit_side_model(examples_df: DataFrame, model_path: str) -> None:
    estimator = LogisticRegression(regParam=1e-4, maxIter=50, family="binomial")
    estimator.fit(build_training_set(examples_df, FEATURES, [0.0, 1.0])).save(
        f"{model_path}/model"
    )


def predict_sides(examples_df: DataFrame, model_path: str) -> DataFrame:
    """Add `p_buy`, the probability of net buying predicted by the saved model."""
    scored_df = LogisticRegressionModel.load(f"{model_path}/model").transform(
        with_features(examples_df, FEATURES)
    )
    p_buy = F.round(vector_to_array("probability")[1], _PROBABILITY_PLACES)
    return scored_df.select(*examples_df.columns, p_buy.alias("p_buy"))


def evaluate_side_model(
    trades_df: DataFrame, bars_df: DataFrame, split_date: dt.date, model_path: str
) -> HoldoutResult:
    """Train on dates before `split_date` and evaluate on the rest.

    The baseline predicts the training set's net buyer rate on each side of the moving average.
    """
    examples_df = truncate_lineage(build_side_examples(trades_df, bars_df))
    train_df = examples_df.where(col("trade_day") < split_date)
    fit_side_model(train_df, model_path)
    scored_df = predict_sides(
        examples_df.where(col("trade_day") >= split_date), model_path
    )

    baseline_df = train_df.groupBy("below_average").agg(avg("label").alias("baseline"))
    metrics_df = scored_df.join(broadcast(baseline_df), "below_average", "left").agg(
        count("*").alias("examples"),
        avg((col("p_buy") - col("label")) ** 2).alias("mean_squared_error"),
        avg((col("baseline") - col("label")) ** 2).alias("baseline_mean_squared_error"),
    )
    return report_holdout(
        scored_df.select(*POSITION_KEY, "trade_day", "net_buyer", "p_buy"),
        metrics_df,
        model_path,
    )
