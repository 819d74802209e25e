from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from ledgerlake.llm import queries
from ledgerlake.llm.language_model import (
    TrainingConfig,
    fit_masked_model,
    score_likelihood,
    tokenize,
)
from ledgerlake.llm.window_network import WindowNetwork
from tests.llm.corpora import (
    make_documents,
    preserves_clashing_columns,
    with_clashing_columns,
)

TRAINING_PLAN = TrainingConfig(merges=2, shard_tokens=40_000, learning_rate=0.03)
PHRASES = [
    "red fox runs",
    "old owl sleeps",
    "tall tree stands",
    "cold rain falls",
    "small boat drifts",
]


def prose(seed, phrases=100):
    return " ".join(random.Random(seed).choices(PHRASES, k=phrases))


@pytest.fixture(scope="module")
def corpus(spark):
    return with_clashing_columns(
        make_documents(spark, [*map(prose, range(500)), None, "", "lonely"])
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_masked_model(corpus, TRAINING_PLAN)


def test_gradient_matches_finite_differences():
    network = WindowNetwork(inputs=5, classes=4, reach=1, embedding=3, hidden=4)
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.5, len(network.initial_weights(np.zeros(4), 0)))
    contexts = rng.integers(5, size=(9, 2))
    targets = rng.integers(4, size=9)

    def compute_loss(delta):
        return -network.log_probs(weights + delta, contexts, targets).mean()

    numeric_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-5
        for delta in np.eye(len(weights)) * 1e-5
    ]
    assert network.gradient(weights, contexts, targets) == pytest.approx(
        numeric_gradient, abs=1e-5
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(model):
    words = prose(seed=-1).split()
    shuffled = random.Random(0).sample(words, len(words))
    token_counts, (original_score, shuffled_score) = model.score(
        [" ".join(words).encode(), " ".join(shuffled).encode()]
    )
    # A phrase's first word is only predictable from its right context, so a unidirectional model cannot beat this bound.
    assert math.exp(-original_score / token_counts[0]) < len(PHRASES) ** (1 / 3)
    assert math.exp(-shuffled_score / token_counts[1]) > 15


def test_score_is_sum_of_masked_token_log_probs(model):
    text = b"Red fox, unheard owl"
    token_ids = model.numbers(tokenize([text]).flatten())
    padding = [model.network.inputs - 1] * 2
    inputs = [*padding, *model.input_of[token_ids], *padding]
    total = 0.0
    for pos, token_id in enumerate(token_ids):
        contexts = np.array(
            [inputs[pos : pos + 2] + inputs[pos + 3 : pos + 5]] * model.network.classes
        )
        class_log_probs = model.network.log_probs(
            model.weights, contexts, np.arange(model.network.classes)
        )
        assert (
            np.exp(class_log_probs[model.class_of] + model.log_share).sum() <= 1 + 1e-5
        )
        total += class_log_probs[model.class_of[token_id]] + model.log_share[token_id]
    assert model.score([b"tall tree", text, b"cold rain"])[1][1] == pytest.approx(
        total, rel=1e-5
    )


def test_out_of_vocabulary_tokens_are_scored_by_frequency(spark):
    # The words share a suffix so that the network cannot distinguish them.
    corpus = make_documents(
        spark, ["the " * 50, "walking " * 9, "talking " * 3, "zzqing"]
    )
    model = fit_masked_model(corpus, replace(TRAINING_PLAN, vocabulary_size=1))
    rows = score_likelihood(
        make_documents(spark, ["walking", "talking", "zzqing", "unseeing"]), model
    ).collect()
    scores = {row.text: row.log_likelihood for row in rows}
    likelihood_ratios = {
        text: math.exp(score - scores["zzqing"]) for text, score in scores.items()
    }
    assert likelihood_ratios == pytest.approx(
        {"walking": 9, "talking": 3, "zzqing": 1, "unseeing": 1}, rel=1e-5
    )


def test_truncated_vocabulary_scores_match_full_vocabulary(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(0)
    texts = [
        " ".join(f"wört{rng.randrange(6000)}" for _ in range(300)) for _ in range(100)
    ]
    docs = make_documents(spark, [*texts, *texts[:2], None, ""], [None, 1] * 52)
    n_recurring_tokens = sum(
        count > 1 for count in Counter(" ".join([*texts, *texts[:2]]).split()).values()
    )
    truncated, full = (
        fit_masked_model(docs, replace(TRAINING_PLAN, vocabulary_size=size))
        for size in (3000, 6000)
    )
    assert len(truncated.vocabulary) < len(full.vocabulary) == n_recurring_tokens

    actual, expected = (
        score_likelihood(docs, model).orderBy("text").toPandas()
        for model in (truncated, full)
    )
    assert list(actual.n_tokens) == [0, 0, *[300] * 102]
    assert list(actual.log_likelihood) == pytest.approx(
        list(expected.log_likelihood), rel=1e-7
    )


def test_training_is_independent_of_partitioning(corpus, model):
    assert np.array_equal(
        fit_masked_model(corpus.repartition(5), TRAINING_PLAN).weights, model.weights
    )


def test_handles_edge_case_rows(spark, model):
    texts = [None, "", " \n", "red fox runs", "red fox runs", prose(1, phrases=100_000)]
    docs = with_clashing_columns(
        make_documents(spark, texts, [None, 1, 2, 3, 3, 4], n_tokens=["x"] * 6)
    )
    rows = score_likelihood(docs, model).collect()
    assert [row.n_tokens for row in rows] == [0, 0, 0, 3, 3, 300_000]
    assert {(row.log_likelihood, row.pseudo_perplexity) for row in rows[:3]} == {
        (0, None)
    }
    assert preserves_clashing_columns(rows)


def test_empty_corpus_produces_usable_model(spark):
    untrained_model = fit_masked_model(make_documents(spark, []))
    assert score_likelihood(make_documents(spark, []), untrained_model).collect() == []
    assert math.isfinite(
        score_likelihood(make_documents(spark, ["any words"]), untrained_model)
        .first()
        .pseudo_perplexity
    )


def test_query_scores_every_document(spark, sample_dir):
    scores = queries.pseudo_likelihood(spark, sample_dir).toPandas()
    assert (
        scores.doc_id.is_unique
        and len(scores) == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )
    assert (scores.pseudo_perplexity > 1).all()
