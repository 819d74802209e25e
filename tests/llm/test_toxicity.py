"""Tests for toxicity scoring. The insults are synthetic test data and do not target anyone."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ledgerlake.llm import queries
from ledgerlake.llm.string_kernel import LandmarkKernel
from ledgerlake.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    compute_roc_auc,
    make_documents,
    generate_words,
    preserves_clashing_columns,
    with_clashing_columns,
)

INSULTS = ["blockhead", "nincompoop", "numbskull"]


def generate_sentence(seed, insult=None):
    words = generate_words(8, seed)
    if insult:
        words[random.Random(seed).randrange(8)] = insult
    return " ".join(words) + "."


def make_labels(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_sentence(seed, INSULTS[seed % 3] if seed % 4 == 0 else None)
        for seed in range(400)
    ] + [None, "", "x"]
    labels = make_labels(
        spark, [int(seed % 4 == 0) for seed in range(400)] + [1, 0, None, 1]
    )
    return fit_toxicity_model(
        with_clashing_columns(make_documents(spark, texts)),
        labels.union(labels),
        landmarks=64,
    )


def test_kernel_equals_the_sum_over_all_subsequences():
    def extract_features(word):
        padded, weights = f" {word} ", Counter()
        for first, second, third in combinations(range(len(padded)), 3):
            if (gaps := third - first - 2) <= 2:
                weights[padded[first], padded[second], padded[third]] += 0.7**gaps
        return {
            key: value / math.hypot(*weights.values()) for key, value in weights.items()
        }

    def compute_kernel(left, right):
        return (
            sum(
                value * extract_features(right).get(key, 0)
                for key, value in extract_features(left).items()
            )
            ** 3
        )

    words = ["a", "banana", "bandana", "réêou", "дурак", "xyz"]
    landmarks = ["banana", "an", "a", "réeou", "дураки"]
    expected = [
        [compute_kernel(word, landmark) for landmark in landmarks] for word in words
    ]
    assert LandmarkKernel(landmarks).kernel(words) == pytest.approx(
        np.array(expected), abs=1e-6
    )


@pytest.mark.parametrize(
    "insult",
    [
        "blockhead",
        "BLOCKHEAD!!",
        "blocxkhead",
        "nincompooop",
        "numb*kull",
        "n.u.m.b.s.k.u.l.l",
        "b l o c k h e a d",
    ],
)
def test_detects_obfuscated_insults(model, insult):
    (toxic_score, clean_score), counts = model.score(
        [generate_sentence(1000, insult).encode(), generate_sentence(1000).encode()]
    )
    assert toxic_score > 0.5 > clean_score and counts == [1, 0]


def test_handles_edge_case_rows(spark, model):
    long_text = (
        " ".join(generate_words(100_000, seed=1)) + " " + "z" * 5000 + " blockhead"
    )
    texts = [None, "", "...", "blockhead", "blockhead", long_text]
    rows = score_toxicity(
        with_clashing_columns(make_documents(spark, texts, [None, 1, 2, 3, 3, 4])),
        model,
    ).collect()
    assert [row.toxic_sentences for row in rows] == [0, 0, 0, 1, 1, 1]
    assert (
        0 <= rows[0].score == rows[1].score < 0.5 < rows[3].score == rows[4].score <= 1
    )
    assert preserves_clashing_columns(rows, but=["score"])


@pytest.mark.parametrize(
    ("known", "expected"), [([], 0.1), ([0, 0], 0.1 / 3), ([1, 1], 2.1 / 3)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, known, expected):
    docs = make_documents(spark, ["one text", "another"])
    constant_model = fit_toxicity_model(docs, make_labels(spark, known), passes=1)
    assert [
        row.score for row in score_toxicity(docs, constant_model).collect()
    ] == pytest.approx([expected] * 2)
    assert score_toxicity(docs.limit(0), constant_model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, largest_dir):
    scores = queries.toxicity_scores(spark, largest_dir).where("held_out")
    held_out = scores.join(
        spark.read.parquet(f"{largest_dir}/labels.parquet"), "doc_id"
    ).toPandas()
    assert compute_roc_auc(held_out.score, held_out.toxic) > 0.95
    assert (held_out.predicted == held_out.toxic).mean() > 0.98
