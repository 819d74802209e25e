"""K-means segmentation of users by trading behaviour."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    stddev_pop,
    when,
)

from ledgerlake.functions.sides import is_buy, notional
from ledgerlake.toolkit import files
from ledgerlake.toolkit.scratch import truncate_lineage
from ledgerlake.toolkit.session import get_shuffle_partitions

# Significant digits kept in the scaling parameters; rounds away floating-point noise from distributed summation order.
_SCALING_DIGITS = 12


@dataclass(frozen=True)
class Segmentation:
    """Feature means, standard deviations (0 for constant features) and centroids in standardized units."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]


def trader_profiles(trades_df: DataFrame) -> DataFrame:
    """Compute each user's trade count, distinct ticker count, mean notional and fraction of buys."""
    return trades_df.groupBy("user_id").agg(
        count("*").alias("trade_count"),
        count_distinct("ticker").alias("ticker_count"),
        (F.sum(notional()).cast("double") / count("*")).alias("mean_amount"),
        (count_if(is_buy()) / count("*")).alias("buy_share"),
    )


def _feature_columns() -> list[Column]:
    return [
        log("trade_count"),
        log("ticker_count"),
        log("mean_amount"),
        col("buy_share"),
    ]


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(_feature_columns(), means, stddevs)
    ]


def fit_segments(
    profiles_df: DataFrame, model_path: str, num_segments: int = 4
) -> None:
    """Standardize the features, fit k-means, and save the scaling parameters and centroids."""
    num_users, *moments = profiles_df.agg(
        count("*"),
        array(*map(avg, _feature_columns())),
        array(
            *(
                when(F.min(feature) < F.max(feature), stddev_pop(feature))
                for feature in _feature_columns()
            )
        ),
    ).first()
    means, stddevs = (
        [float(f"{value or 0:.{_SCALING_DIGITS}g}") for value in values]
        for values in moments
    )

    centroids = [[0.0] * len(means)]
    if num_users:
        # K-means initialization samples by row position, so fix the partitioning and sort order for reproducibility.
        partitioned_df = profiles_df.repartition(
            get_shuffle_partitions(profiles_df.sparkSession), "user_id"
        )
        feature_vector = array_to_vector(array(*_standardize_features(means, stddevs)))
        features_df = partitioned_df.sortWithinPartitions("user_id").select(
            feature_vector.alias("features")
        )
        kmeans_model = KMeans(
            k=num_segments, seed=0, initSteps=4, maxIter=50, tol=0.01
        ).fit(features_df)
        centroids = sorted(
            centroid.tolist() for centroid in kmeans_model.clusterCenters()
        )
    model = Segmentation(means, stddevs, centroids)
    files.write_text(
        profiles_df.sparkSession, f"{model_path}/model.json", json.dumps(asdict(model))
    )


def assign_segments(profiles_df: DataFrame, model_path: str) -> DataFrame:
    """Assign each user, including unseen users, to the nearest saved centroid. Segment 0 trades least often."""
    model = Segmentation(
        **json.loads(
            files.read_text(profiles_df.sparkSession, f"{model_path}/model.json")
        )
    )
    features = _standardize_features(model.means, model.deviations)
    distances = array(
        *(
            sum((x - coord) ** 2 for x, coord in zip(features, centroid))
            for centroid in model.centres
        )
    )
    return profiles_df.withColumn(
        "segment", array_position(distances, array_min(distances)) - 1
    )


def segment_traders(
    trades_df: DataFrame, model_path: str, num_segments: int = 4
) -> DataFrame:
    """Fit the segmentation model on all users and assign each user to a segment."""
    profiles_df = truncate_lineage(trader_profiles(trades_df))
    fit_segments(profiles_df, model_path, num_segments)
    return assign_segments(profiles_df, model_path)
