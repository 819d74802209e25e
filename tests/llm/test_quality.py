from __future__ import annotations

import numpy as np
import pytest

from ledgerlake.llm import queries
from ledgerlake.llm.quality import fit_quality_model, score_quality
from ledgerlake.llm.training import Calibration, labelled_sample
from tests.llm.corpora import (
    compute_roc_auc,
    make_documents,
    generate_words,
    preserves_clashing_columns,
    with_clashing_columns,
)


def text(seed, good, words=60):
    # Low-quality texts are deliberately garbled for the test.
    return " ".join(
        word if good else f"{word.upper()}$$$" for word in generate_words(words, seed)
    )


def make_labels(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, label int")


def test_sample_is_bounded_weighted_and_independent_of_partitioning(spark):
    docs = make_documents(spark, map(str, range(1000)))
    labels = make_labels(spark, [1] * 900 + [0] * 40 + [None, 7] * 30 + [0] * 50)
    sample = sorted(labelled_sample(docs, labels, per_label=100).collect())
    assert (
        sorted((row.label, row.weight) for row in sample)
        == [(0, 1.0)] * 40 + [(1, 9.0)] * 100
    )
    assert (
        sorted(
            labelled_sample(
                docs.repartition(3), labels.union(labels), per_label=100
            ).collect()
        )
        == sample
    )


def test_calibration_recovers_a_logistic_curve():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(20_000, 1))
    outcomes = rng.random(len(scores)) < 1 / (1 + np.exp(1 - 2 * scores[:, 0]))
    calibration = Calibration.fit(
        scores, outcomes.astype(int), np.ones(len(scores)), prior=0.5
    )
    assert (*calibration.slopes, calibration.intercept) == pytest.approx(
        (2, -1), abs=0.1
    )


@pytest.mark.parametrize("examples", [20, 200])
def test_handles_edge_case_rows(spark, examples):
    train_df = make_documents(
        spark, [*(text(seed, good=seed % 2) for seed in range(examples)), None]
    )
    model = fit_quality_model(
        with_clashing_columns(train_df),
        make_labels(spark, [seed % 2 for seed in range(examples + 2)]),
    )
    garbled_tail_text = text(-1, good=True, words=5_000) + text(
        -2, good=False, words=200_000
    )
    texts = [
        None,
        "",
        text(-3, good=True),
        text(-3, good=True),
        text(-4, good=False),
        garbled_tail_text,
    ]
    rows = score_quality(
        with_clashing_columns(make_documents(spark, texts, [None, 1, 2, 2, 3, 4])),
        model,
    ).collect()
    assert rows[0].compression_advantage == 0 and 0 < rows[0].score == rows[1].score < 1
    assert (
        rows[2].score == rows[3].score > 0.7 and max(rows[4].score, rows[5].score) < 0.3
    )
    assert preserves_clashing_columns(rows, but=["score"])


def test_empty_tables(spark):
    untrained_model = fit_quality_model(
        make_documents(spark, []), make_labels(spark, [])
    )
    assert score_quality(make_documents(spark, []), untrained_model).collect() == []
    assert (
        score_quality(make_documents(spark, ["any text"]), untrained_model)
        .first()
        .score
        == 0.5
    )


def test_query_is_accurate_on_held_out_documents(spark, largest_dir):
    scores = queries.quality_scores(spark, largest_dir).where("held_out")
    held_out = scores.join(
        spark.read.parquet(f"{largest_dir}/labels.parquet"), "doc_id"
    ).toPandas()
    assert compute_roc_auc(held_out.score, held_out.quality) > 0.98
    assert (held_out.predicted == held_out.quality).mean() > 0.97
