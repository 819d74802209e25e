"""Shared utilities for model training and evaluation."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from ledgerlake.toolkit import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HoldoutResult:
    """Predictions for the holdout period, with metrics comparing them to a naive baseline."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def with_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the MLlib vector column `features`."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def build_training_set(
    examples: DataFrame, features: Sequence[str], prior_labels: Sequence[float]
) -> DataFrame:
    """Return `features` and `label`, adding a pseudo-observation with all-zero features for each prior label.

    The prior keeps the fit well defined when the training set is small, single-class or empty.
    """
    zero_features = (lit(0.0) for _ in features)
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        *zero_features, explode(lit(list(prior_labels)))
    )
    return with_features(
        examples.select(*features, "label").union(prior), features
    ).select("features", "label")


def report_holdout(
    predictions: DataFrame, metrics_df: DataFrame, model_path: str
) -> HoldoutResult:
    """Log the single row of `metrics_df` and save it as JSON alongside the model."""
    metrics = metrics_df.first().asDict()
    files.write_text(
        metrics_df.sparkSession, f"{model_path}/holdout.json", json.dumps(metrics)
    )
    log.info("Held-out result of %s: %s", model_path, metrics)
    return HoldoutResult(predictions, metrics)
