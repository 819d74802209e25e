"""Tests for the ML models: holdout accuracy, data leakage and reproducibility."""

import json
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, collect_set, expr, when

from ledgerlake.learning import (
    bar_anomalies,
    recommendations,
    segments,
    trade_side,
    volume,
)
from ledgerlake.operators.staging import clean_bars, clean_trades
from ledgerlake.queries import predictions
from ledgerlake.queries.common import read_bars, read_trades
from ledgerlake.queries.plain_sql import build_statement
from ledgerlake.queries.predictions import HOLDOUT_START
from tests.builders import (
    DEFAULT_INGESTION_DATE,
    assert_same_rows,
    collect_sorted_rows,
    table,
    make_trade,
)
from tests.comparison import assert_matches_sql

PROBE_DAY = "2024-11-15"


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("query", "prediction", "known_part"),
    [
        (predictions.trade_side_model, "p_buy", "held_out_trade_sides"),
        (predictions.volume_forecast, "predicted_volume", "held_out_volumes"),
        (predictions.trader_segments, "segment", "trader_profiles"),
    ],
)
def test_predictions_cover_exactly_the_expected_rows(
    spark, request, folder, query, prediction, known_part
):
    data_dir = request.getfixturevalue(folder)
    predicted = query(spark, data_dir).dropna(subset=prediction)
    assert_matches_sql(
        predicted.drop(prediction), build_statement(known_part), data_dir
    )


def test_side_model_beats_baseline(spark, larger_dir, tmp_path):
    trades = read_trades(spark, larger_dir)
    bars = read_bars(spark, larger_dir)
    holdout = trade_side.evaluate_side_model(trades, bars, HOLDOUT_START, str(tmp_path))
    actual, p_buy = np.array(
        collect_sorted_rows(holdout.predictions, "net_buyer", "p_buy")
    ).T
    assert 0 <= p_buy.min() < p_buy.max() <= 1
    assert np.mean((actual - p_buy) ** 2) == pytest.approx(
        holdout.metrics["mean_squared_error"]
    )
    assert (
        holdout.metrics["mean_squared_error"]
        < holdout.metrics["baseline_mean_squared_error"]
    )
    assert json.loads(Path(tmp_path, "holdout.json").read_text()) == holdout.metrics


def test_side_model_has_no_leakage_from_same_day_trades_or_future_rows(
    spark, sample_dir, tmp_path
):
    trades = read_trades(spark, sample_dir)
    bars = read_bars(spark, sample_dir)
    flipped_side = expr(
        f"""CASE WHEN transaction_date < '{PROBE_DAY}' THEN transaction_type
                 WHEN transaction_type = 'BUY' THEN 'SELL' WHEN transaction_type = 'SELL' THEN 'BUY' END"""
    )
    perturbed_inputs = trades.withColumn("transaction_type", flipped_side), bars.where(
        col("price_date") <= PROBE_DAY
    )
    perturbed = trade_side.evaluate_side_model(
        *perturbed_inputs, HOLDOUT_START, str(tmp_path)
    ).predictions
    original = predictions.trade_side_model(spark, sample_dir).where(
        col("trade_day") <= PROBE_DAY
    )
    assert not original.where(col("trade_day") == PROBE_DAY).isEmpty()
    assert_same_rows(perturbed.drop("net_buyer"), original)


def test_volume_forecast_beats_previous_volume_baseline(spark, larger_dir, tmp_path):
    holdout = volume.evaluate_volume_model(
        read_bars(spark, larger_dir), HOLDOUT_START, str(tmp_path)
    )
    actual, predicted = np.log(
        collect_sorted_rows(holdout.predictions, "volume", "predicted_volume")
    ).T
    assert np.sqrt(np.mean((actual - predicted) ** 2)) == pytest.approx(
        holdout.metrics["log_error"]
    )
    assert holdout.metrics["log_error"] < 0.95 * holdout.metrics["baseline_log_error"]


def test_volume_forecast_has_no_leakage_from_same_day_or_future_volumes(
    spark, sample_dir, tmp_path
):
    inflated_volume = when(col("price_date") >= PROBE_DAY, 1000).otherwise(1) * col(
        "volume"
    )
    bars = read_bars(spark, sample_dir).withColumn("volume", inflated_volume)
    perturbed = volume.evaluate_volume_model(
        bars, HOLDOUT_START, str(tmp_path)
    ).predictions
    date_filter = col("price_date") <= PROBE_DAY
    assert_same_rows(
        perturbed.where(date_filter).drop("volume"),
        predictions.volume_forecast(spark, sample_dir).where(date_filter),
    )


def test_models_fall_back_to_prior_without_training_rows(spark, awkward_dir):
    assert collect_sorted_rows(
        predictions.trade_side_model(spark, awkward_dir).select("p_buy").distinct()
    ) == [(0.5,)]
    forecasts = np.array(
        collect_sorted_rows(
            predictions.volume_forecast(spark, awkward_dir), "predicted_volume"
        )
    )
    assert np.isfinite(forecasts).all() and forecasts.min() > 0


@pytest.mark.parametrize(
    "query", [predictions.ticker_recommendations, predictions.trader_segments]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def split_purchases_by_period(trades):
    train_tickers = defaultdict(set)
    holdout_tickers = defaultdict(set)
    in_training_period = col("transaction_date") < HOLDOUT_START
    purchases = trades.where("transaction_type = 'BUY'").select(
        "user_id", "ticker", in_training_period
    )
    for user, ticker, is_train in purchases.distinct().collect():
        (train_tickers if is_train else holdout_tickers)[user].add(ticker)
    return train_tickers, holdout_tickers


def group_recommendations_by_user(recommendations_df):
    recs_by_user = defaultdict(list)
    for user, rank, ticker in collect_sorted_rows(recommendations_df):
        recs_by_user[user].append(ticker)
        assert rank == len(recs_by_user[user])
    return recs_by_user


def test_recommender_beats_popularity_baseline(spark, largest_dir, tmp_path):
    trades = read_trades(spark, largest_dir)
    holdout = recommendations.evaluate_recommender(trades, HOLDOUT_START, str(tmp_path))
    (train_tickers, holdout_tickers), recs_by_user = split_purchases_by_period(
        trades
    ), group_recommendations_by_user(holdout.predictions)
    buyer_counts = Counter(
        ticker for tickers in train_tickers.values() for ticker in tickers
    )
    popular_tickers = sorted(
        buyer_counts, key=lambda ticker: (-buyer_counts[ticker], ticker)
    )

    hits = sum(
        not holdout_tickers[user].isdisjoint(recs_by_user[user])
        for user in train_tickers
    )
    baseline_hits = sum(
        not holdout_tickers[user].isdisjoint(
            [t for t in popular_tickers if t not in train_tickers[user]][:5]
        )
        for user in train_tickers
    )
    assert (holdout.metrics["hits"], holdout.metrics["baseline_hits"]) == (
        hits,
        baseline_hits,
    )
    assert hits > 1.1 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark, larger_dir, tmp_path):
    first_purchases = recommendations.first_purchases(read_trades(spark, larger_dir))
    recommendations.fit_recommender(first_purchases, str(tmp_path))
    suggestions = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "suggestions")), "src", "ticker", "strength"
    )
    popularity = dict(
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "popularity")), "ticker", "position"
        )
    )

    expected = {}
    for user, purchased in (
        first_purchases.groupBy("user_id").agg(collect_set("ticker")).collect()
    ):
        scores = {ticker: -position for ticker, position in popularity.items()}
        for src, ticker, strength in suggestions:
            if src in purchased:
                scores[ticker] = max(scores[ticker], strength)
        expected[user] = sorted(
            scores.keys() - purchased, key=lambda ticker: (-scores[ticker], ticker)
        )[:5]
    assert (
        group_recommendations_by_user(
            recommendations.recommend(first_purchases, str(tmp_path))
        )
        == expected
    )


def test_recommends_five_new_tickers_per_user_or_all_available(spark, sample_dir):
    train_tickers, _ = split_purchases_by_period(read_trades(spark, sample_dir))
    recs_by_user = group_recommendations_by_user(
        predictions.ticker_recommendations(spark, sample_dir)
    )
    known_tickers = set().union(*train_tickers.values())
    assert recs_by_user.keys() <= train_tickers.keys()
    for user, tickers in train_tickers.items():
        assert set(recs_by_user[user]) <= known_tickers - tickers
        assert (
            len(set(recs_by_user[user]))
            == len(recs_by_user[user])
            == min(5, len(known_tickers - tickers))
        )


def test_segments_are_compact_stable_and_reproducible(spark, larger_dir):
    rows = collect_sorted_rows(predictions.trader_segments(spark, larger_dir))
    assert rows == collect_sorted_rows(predictions.trader_segments(spark, larger_dir))
    features = np.array([row[1:5] for row in rows])
    assignments = np.array([row[5] for row in rows])
    points = np.column_stack([np.log(features[:, :3]), features[:, 3]])
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def squared_distances(labels):
        return np.stack(
            [
                ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
                for label in range(4)
            ]
        )

    quartiles = np.argsort(np.argsort(features[:, 0], kind="stable")) * 4 // len(rows)
    assert set(assignments) == {0, 1, 2, 3}
    assert np.mean(squared_distances(assignments).argmin(axis=0) == assignments) >= 0.95
    assert (
        assignments.choose(squared_distances(assignments)).sum()
        <= quartiles.choose(squared_distances(quartiles)).sum()
    )


def test_outliers_get_own_segments_and_saved_model_assigns_new_user(spark, tmp_path):
    def make_trades(share_counts):
        rows = [
            make_trade("2024-01-02", f"u{user:03}", "AAA", shares)
            for user, shares in enumerate(share_counts)
        ]
        return clean_trades(table(spark, "raw_trades", rows))

    fitted = segments.segment_traders(
        make_trades([1] * 300 + [2, 1000, 1001]), str(tmp_path)
    )
    assert collect_sorted_rows(fitted.select("mean_amount", "segment").distinct()) == [
        (10, 0),
        (20, 1),
        (10000, 2),
        (10010, 3),
    ]
    assert (
        segments.assign_segments(
            segments.trader_profiles(make_trades([900])), str(tmp_path)
        )
        .first()
        .segment
        == 2
    )


def test_detects_corrupt_bars_below_fixed_threshold(spark, tmp_path):
    rng, rows = random.Random(0), {}
    for ticker, volatility in (("CALM", 0.003), ("WILD", 0.05)):
        for day in (
            f"2024-{month:02}-{day:02}" for month in (1, 2, 3) for day in range(1, 29)
        ):
            close = round(100 * (1 + rng.uniform(-volatility, volatility)), 2)
            high, low = (
                round(close * (1 + sign * rng.uniform(0, volatility)), 2)
                for sign in (1, -1)
            )
            rows[ticker, day] = [
                day,
                ticker,
                low,
                high,
                low,
                close,
                rng.randint(900, 1100),
                DEFAULT_INGESTION_DATE,
            ]
    for day in range(1, 11):
        rows["SHORT", day] = [
            f"2024-03-{day:02}",
            "SHORT",
            50,
            50.1,
            49.9,
            50 + day % 2 / 10,
            1000 + day,
            DEFAULT_INGESTION_DATE,
        ]
    rows["NEW", "2024-03-28"] = [
        "2024-03-28",
        "NEW",
        None,
        None,
        None,
        5,
        None,
        DEFAULT_INGESTION_DATE,
    ]
    # Inject synthetic anomalies: a close 10% too high, volumes in the wrong unit, a 10x close, and a bad
    # close superseded by a later revision.
    rows["CALM", "2024-03-12"][5] = 110
    rows["CALM", "2024-02-10"][6] *= 1000
    rows["SHORT", 5][6] *= 1000
    rows["WILD", "2024-02-20"][5] = 1000
    rows["CALM", "superseded"] = [
        "2024-01-15",
        "CALM",
        100,
        100,
        100,
        88,
        1000,
        "2024-01-16",
    ]

    scored = bar_anomalies.detect_bar_anomalies(
        clean_bars(table(spark, "raw_prices", rows.values())), str(tmp_path)
    )
    assert scored.where("score >= 0").count() == len(rows)
    assert collect_sorted_rows(
        scored.where("is_suspect"), "ticker", "price_date", "escapes_fixed_rule"
    ) == [
        ("CALM", "2024-01-15", True),
        ("CALM", "2024-02-10", True),
        ("CALM", "2024-03-12", True),
        ("SHORT", "2024-03-05", True),
        ("WILD", "2024-02-20", False),
    ]


def test_anomaly_rate_is_low_on_real_bars(spark, larger_dir):
    anomaly_rate = (
        predictions.bar_anomaly_model(spark, larger_dir)
        .agg(avg(col("is_suspect").cast("int")))
        .first()[0]
    )
    assert 0 < anomaly_rate < 0.02
