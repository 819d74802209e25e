"""Shared classifier utilities: bounded sampling of labelled documents and probability calibration."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, max_by

from ledgerlake.llm.frames import uniform
from ledgerlake.toolkit.scratch import truncate_lineage

_RIDGE_PENALTY = 0.01
_NEWTON_STEPS = 50


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Return (text, label, weight) for at most `per_label` documents per label (0 and 1) in `labels` (doc_id, label).

    Sampling depends only on the ids. `weight` is the number of labelled documents a row represents. Texts are
    deduplicated and conflicting labels resolve to 1. Other label values and labels without a document are ignored.
    """
    valid_labels = truncate_lineage(
        labels.select("doc_id", col("label").cast("int"))
        .where(col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    counts = dict(valid_labels.groupBy("label").count().collect())
    sample_key = uniform("doc_id")

    def sample_label(label: int) -> DataFrame:
        count = counts.get(label, 1)
        candidates = valid_labels.where(
            (col("label") == label)
            & (sample_key < (per_label + 8 * math.sqrt(per_label) + 8) / count)
        )
        return (
            candidates.orderBy(sample_key)
            .limit(per_label)
            .withColumn("weight", lit(max(count / per_label, 1.0)))
        )

    return truncate_lineage(
        docs.select("doc_id", "text")
        .join(broadcast(sample_label(0).union(sample_label(1))), "doc_id")
        .groupBy(coalesce("text", lit("")).alias("text"))
        .agg(F.max("label").alias("label"), max_by("weight", "label").alias("weight"))
    )


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic model that maps raw scores to the probability of label 1 (Platt, 1999)."""

    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, weights: np.ndarray, prior: float
    ) -> Calibration:
        """Fit to one row of scores per example. Without both labels the output is constant (`prior` for empty input).

        Scores should be scaled so that a difference of 1 is meaningful. They are not standardized, which keeps a
        low-variance score from getting a steep slope.
        """
        num_positive = np.count_nonzero(labels == 1)
        num_negative = np.count_nonzero(labels == 0)
        if not (num_positive and num_negative):
            positive_rate = (num_positive + prior) / (len(labels) + 1)
            return cls(
                np.zeros(scores.shape[1]), math.log(positive_rate / (1 - positive_rate))
            )

        targets = np.where(
            labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        weights = weights / weights.mean()
        score_means = scores.mean(axis=0)
        inputs = np.column_stack([scores - score_means, np.ones(len(labels))])
        coefs = np.zeros(inputs.shape[1])
        for _ in range(_NEWTON_STEPS):
            predicted = _logistic(inputs @ coefs)
            gradient = (
                inputs.T @ (weights * (predicted - targets)) + _RIDGE_PENALTY * coefs
            )
            hessian = (
                inputs.T * (weights * predicted * (1 - predicted))
            ) @ inputs + _RIDGE_PENALTY * np.eye(len(coefs))
            step = np.linalg.solve(hessian, gradient)
            coefs -= step / max(1.0, np.abs(step).max() / 2)
        return cls(coefs[:-1], float(coefs[-1] - coefs[:-1] @ score_means))

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return _logistic(scores @ self.slopes + self.intercept)


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
