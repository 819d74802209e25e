"""Anomaly detection for price bars using per-ticker baselines.

A fixed threshold on the change in close misses a 10% jump in a low-volatility stock, as well as corrupt open,
range or volume values. The model stores each ticker's median and interdecile spread for four measures; both
statistics are robust to corrupt bars. Baselines are shrunk toward market-wide values, more strongly for
tickers with a short history, so every bar gets a score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    median,
    percentile,
    signum,
    struct,
    try_divide,
    when,
)

from ledgerlake.functions.money import growth_factor, percent_change
from ledgerlake.operators.bars import (
    TICKER_DAY_KEY,
    ticker_date_window,
    deduplicate_bars,
)
from ledgerlake.operators.monitors import ANOMALY_THRESHOLD_PCT
from ledgerlake.toolkit.joins import broadcast_if_small, skew_safe_join
from ledgerlake.toolkit.scratch import truncate_lineage

PRICE_MEASURES = ("return", "intraday_move", "range")
MEASURES = (*PRICE_MEASURES, "volume")

# Interdecile range of a normal distribution, in standard deviations.
_INTERDECILE_RANGE_SIGMAS = 2.563
# Deviation floors for price measures (as a fraction of the close) and for log volume.
_MIN_PRICE_DEVIATION = 0.002
_MIN_VOLUME_DEVIATION = 0.1
# A close is anomalous only if it is far from all of these lagged closes, so reverting after a spike is not flagged.
_NUM_LAGGED_CLOSES = 3


def _with_lagged_closes(bars_df: DataFrame) -> DataFrame:
    """Keep the latest bar per ticker and day, and add an array of lagged closes, most recent first."""
    lags = (
        lag("close_price", offset).over(ticker_date_window())
        for offset in range(1, _NUM_LAGGED_CLOSES + 1)
    )
    return deduplicate_bars(bars_df).withColumn("earlier", array(*lags))


def _measures(previous_close: Column) -> dict[str, Column]:
    """Return a bar's scale-invariant measures, keyed by name."""
    close = col("close_price")
    return {
        "return": log(growth_factor(close, previous_close)),
        "intraday_move": growth_factor(close - col("open_price"), close),
        "range": growth_factor(col("high_price") - col("low_price"), close),
        # Signed log1p is defined for zero and negative volumes, which should score as outliers.
        "volume": signum("volume") * log1p(F.abs(col("volume").cast("double"))),
    }


def _fit_baselines(lagged_df: DataFrame, model_path: str, prior_weight: float) -> None:
    # Account for the one-cent tick size, which is a large relative move for penny stocks.
    price_floor = greatest(lit(_MIN_PRICE_DEVIATION), 0.01 / median("close_price"))

    def compute_stats(name: str, measure: Column) -> Column:
        deciles = percentile(measure, [0.1, 0.5, 0.9])
        deviation = (deciles[2] - deciles[0]) / _INTERDECILE_RANGE_SIGMAS
        floor = price_floor if name in PRICE_MEASURES else lit(_MIN_VOLUME_DEVIATION)
        stats = {
            "bars": count(measure),
            "centre": deciles[1],
            "deviation": deviation,
            "floor": floor,
        }
        return struct(*(value.alias(stat) for stat, value in stats.items())).alias(name)

    measures = _measures(col("earlier")[0])
    stats_df = truncate_lineage(
        lagged_df.groupBy("ticker").agg(
            *(compute_stats(*item) for item in measures.items())
        )
    )
    prior_keys = [(name, "deviation") for name in MEASURES] + [
        (name, "centre") for name in PRICE_MEASURES
    ]
    # Rounding bounds the number of distinct values that an exact median has to keep.
    medians = (
        percentile(F.round(col(name)[stat], 4), 0.5, col(name)["bars"])
        for name, stat in prior_keys
    )
    market_priors = dict(zip(prior_keys, stats_df.agg(*medians).first()))

    def shrink_to_prior(name: str, stat: str) -> Column:
        num_bars = col(name)["bars"]
        value = col(name)[stat]
        prior = lit(market_priors.get((name, stat))).cast("double")
        return coalesce(
            try_divide(
                num_bars * value + prior_weight * prior, num_bars + prior_weight
            ),
            value,
            prior,
        )

    def build_baseline(name: str) -> Column:
        sigma = greatest(shrink_to_prior(name, "deviation"), col(name)["floor"])
        return struct(
            shrink_to_prior(name, "centre").alias("centre"), sigma.alias("deviation")
        ).alias(f"{name}_norm")

    stats_df.select("ticker", *map(build_baseline, MEASURES)).write.parquet(
        f"{model_path}/norms"
    )


def _score_bars(
    bars_df: DataFrame, lagged_df: DataFrame, model_path: str, threshold: float
) -> DataFrame:
    measures_by_lag = [
        _measures(col("earlier")[lag_index]) for lag_index in range(_NUM_LAGGED_CLOSES)
    ]

    def score_measure(name: str) -> Column:
        baseline = col(f"{name}_norm")
        abs_deviations = [
            F.abs(measures[name] - baseline["centre"]) for measures in measures_by_lag
        ]
        z_score = (
            least(*abs_deviations) if name == "return" else abs_deviations[0]
        ) / baseline["deviation"]
        return when(
            z_score.isNotNull(),
            struct(z_score.alias("score"), lit(name).alias("oddest_measure")),
        )

    baselines_df = broadcast_if_small(
        bars_df.sparkSession.read.parquet(f"{model_path}/norms")
    )
    pct_change = percent_change(col("close_price"), col("earlier")[0], 2).alias(
        "pct_change"
    )
    is_suspect = col("score") > threshold
    exceeds_fixed_threshold = coalesce(
        F.abs("pct_change") > ANOMALY_THRESHOLD_PCT, lit(False)
    )
    return (
        skew_safe_join(
            skew_safe_join(
                bars_df, lagged_df.select(*TICKER_DAY_KEY, "earlier"), TICKER_DAY_KEY
            ),
            baselines_df,
            ["ticker"],
        )
        .withColumn("worst", greatest(*map(score_measure, MEASURES)))
        .select(*TICKER_DAY_KEY, "consumed_at", "close_price", pct_change, "worst.*")
        .fillna(0.0, "score")
        .withColumns(
            {
                "is_suspect": is_suspect,
                "escapes_fixed_rule": is_suspect & ~exceeds_fixed_threshold,
            }
        )
    )


def detect_bar_anomalies(
    bars_df: DataFrame,
    model_path: str,
    threshold: float = 6.0,
    prior_weight: float = 5.0,
) -> DataFrame:
    """Score each bar by its largest absolute robust z-score against its ticker's baselines; 0 if all scores are null.

    Baselines are fitted on the latest bar of each day and saved under `model_path`; duplicate and superseded bars are
    also scored. The market prior is weighted as `prior_weight` bars. Median volume has no prior, as it is not
    comparable across tickers. `is_suspect` flags scores above `threshold`, and `escapes_fixed_rule` flags suspect bars
    whose close changed too little to trigger the price anomaly monitor.
    """
    lagged_df = truncate_lineage(_with_lagged_closes(bars_df))
    _fit_baselines(lagged_df, model_path, prior_weight)
    return _score_bars(bars_df, lagged_df, model_path, threshold)
