"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

Sentence labels are derived from labelled texts of any length by multiple-instance learning (Andrews, Tsochantaridis
and Hofmann, 2002): all sentences of a clean text are clean, and the highest-scoring ones of a toxic text are toxic.
The first pass scores sentences by how overrepresented their word stems are in toxic texts; later passes use the SVM
itself. Logistic calibration maps a text's toxic sentence count and length to its final score.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import chain, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    desc,
    explode,
    left,
    lit,
    log,
    when,
)

from ledgerlake.llm.frames import with_struct_fields
from ledgerlake.llm.string_kernel import LandmarkKernel, SentenceClassifier
from ledgerlake.llm.tasks import decode_lowercase, apply_text_udf
from ledgerlake.llm.training import Calibration, labelled_sample
from ledgerlake.toolkit.scratch import truncate_lineage

# Longer sentences and words are scored in chunks of these lengths.
_SENTENCE_WORDS, _WORD_LETTERS = 32, 48

_SENTENCE_BREAK = "."
_SPELT_OUT = re.compile(r"\s[^\W_](?:[ ._*-]{1,2}[^\W_]\b){2,}")
_PUNCTUATION = string.punctuation.encode()

_WORD_CACHE_SIZE = 400_000
_MAX_COMMON_WORDS = 30_000

# Maximum number of top-scoring sentences per text to train on, by label.
_CANDIDATE_COUNT_BY_LABEL = {0: 3, 1: 6}

# The first pass flags stems that are _SUSPECT_ODDS times as frequent in toxic texts as in clean ones, with
# _SUSPECT_EVIDENCE as the log-likelihood ratio threshold.
_STEM_LENGTHS = (4, 5, 6, 7, 8, _WORD_LETTERS + 1)
_SUSPECT_ODDS, _SUSPECT_EVIDENCE = 3, 4.5


@dataclass(frozen=True)
class _StemScorer:
    """Initial scorer, used before an SVM is trained. One flagged word outweighs many weakly associated ones."""

    evidence: dict[str, float]
    bias: float = -1.0

    def word_scores(self, words: Sequence[str]) -> np.ndarray:
        max_ratios = [
            max(self.evidence.get(f"{word} "[:length], 0.0) for length in _STEM_LENGTHS)
            for word in words
        ]
        return (np.array(max_ratios) / _SUSPECT_EVIDENCE) ** 4


@dataclass(frozen=True)
class SentenceScorer:
    """Applies a sentence classifier to whole texts, caching scores so the kernel runs once per word per task."""

    machine: SentenceClassifier | _StemScorer
    _scores: dict[str, float] = field(default_factory=dict)

    def margins(
        self, texts: list[bytes]
    ) -> list[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Return each text's tokens (words and sentence breaks), sentence start offsets and sentence margins."""
        tokenized = _tokenize_with_breaks(texts)
        tokens = tokenized.flatten().dictionary_encode()
        text_offsets = tokenized.offsets.to_numpy()[:-1]
        scores = self._word_scores(tokens.dictionary.to_numpy(zero_copy_only=False))[
            tokens.indices.to_numpy()
        ]
        positions = np.arange(len(scores))
        is_break = np.isnan(scores)
        tokens_since_break = positions - np.maximum.accumulate(
            np.where(is_break, positions, -1)
        )
        starts = np.flatnonzero(tokens_since_break % _SENTENCE_WORDS == 1)
        margins = (
            np.add.reduceat(np.where(is_break, 0, scores), starts) + self.machine.bias
        )
        spans = (
            slice(*bounds)
            for bounds in pairwise(
                [*np.searchsorted(starts, text_offsets), len(starts)]
            )
        )
        return [
            (text.values, starts[span] - offset, margins[span])
            for text, offset, span in zip(tokenized, text_offsets, spans)
        ]

    def suspects(self, texts: list[bytes]) -> list[list[tuple[str, float]]]:
        """Return each text's top (sentence, margin) pairs in descending order of margin."""
        candidates = []
        for tokens, starts, margins in self.margins(texts):
            top_indices = np.argsort(-margins, kind="stable")[
                : max(_CANDIDATE_COUNT_BY_LABEL.values())
            ]
            candidates.append(
                [
                    (_training_sentence(tokens, starts[i]), margins[i])
                    for i in top_indices
                ]
            )
        return candidates

    def evidence(self, texts: list[bytes]) -> tuple[np.ndarray, list[int]]:
        """Return each text's calibration features (log soft count of toxic sentences, log length) and hard count."""
        scored = self.margins(texts)
        soft_counts = [
            0.25 + (np.clip((margins + 1) / 2, 0, 1.25) ** 2).sum()
            for _, _, margins in scored
        ]
        lengths = [100 + len(tokens) for tokens, _, _ in scored]
        return np.log([soft_counts, lengths]).T, [
            np.count_nonzero(margins > 0) for _, _, margins in scored
        ]

    def _word_scores(self, words: Sequence[str]) -> np.ndarray:
        """Score distinct words, returning NaN for a sentence break."""
        if len(self._scores) > _WORD_CACHE_SIZE:
            self._scores.clear()
        self._scores[_SENTENCE_BREAK] = np.nan
        uncached = [word for word in words if word not in self._scores]
        cacheable = [word for word in uncached if len(word) <= _WORD_LETTERS]
        self._scores.update(
            zip(cacheable, self.machine.word_scores(cacheable).tolist())
        )
        long_word_scores = {
            word: self.machine.word_scores(_split_long_word(word)).sum()
            for word in uncached
            if len(word) > _WORD_LETTERS
        }
        return np.array(
            [
                (
                    long_word_scores[word]
                    if word in long_word_scores
                    else self._scores[word]
                )
                for word in words
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    judge: SentenceScorer
    calibration: Calibration

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, list[int]]:
        features, toxic_sentences = self.judge.evidence(texts)
        return self.calibration.probability(features), toxic_sentences


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    per_label: int = 3000,
    landmarks: int = 384,
    cost: float = 10.0,
    passes: int = 2,
) -> ToxicityModel:
    """Train on at most `per_label` texts from each class in `labels` (doc_id, label): toxic (1) and clean (0).

    Each pass collects a few sentences per sampled text for training. Without examples of both classes, every
    text gets the same score, which is 0.1 if there are no examples at all.
    """
    sample = labelled_sample(docs, labels, per_label)
    counts = truncate_lineage(_document_frequencies(sample))
    common_words = _collect_top_scores(counts.select("word", "clean"))
    scorer, clean = (
        SentenceScorer(
            _StemScorer(_collect_top_scores(_stem_log_likelihood_ratios(counts)))
        ),
        set(),
    )
    for _ in range(passes):
        toxic = set()
        for label, candidates in _collect_candidate_sentences(sample, scorer):
            sentences = [sentence for sentence, _ in candidates]
            if label == 0:
                clean.update(sentences[: _CANDIDATE_COUNT_BY_LABEL[0]])
            else:
                toxic.update(
                    sentences[: max(1, sum(margin > 0 for _, margin in candidates))]
                )
        toxic_tokens, clean_tokens = (
            [sentence.split(" ") for sentence in sorted(group)]
            for group in (toxic, clean)
        )
        kernel = _choose_landmarks(
            toxic_tokens, scorer.machine, common_words, landmarks
        )
        scorer = SentenceScorer(
            _fit_classifier(toxic_tokens, clean_tokens, kernel, cost)
        )

    features = apply_text_udf(
        lambda texts: scorer.evidence(texts)[0].T, "toxic double, length double"
    ).alias("evidence")
    rows = (
        sample.select(features, "label", "weight")
        .select("evidence.*", "label", "weight")
        .collect()
    )
    examples = np.array(sorted(rows)).reshape(-1, 4)
    return ToxicityModel(
        scorer,
        Calibration.fit(examples[:, :2], examples[:, 2], examples[:, 3], prior=0.1),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the columns `score` (the probability that a text is toxic) and `toxic_sentences`.

    Case and punctuation inside words are ignored, and letters spelt out one by one are joined. Each row is scored
    independently on its full text, so duplicate rows are preserved and ids are ignored. A null or empty text is scored
    as if all its sentences were clean.
    """
    return with_struct_fields(
        docs, apply_text_udf(model.score, "score double, toxic_sentences int")
    )


def _tokenize_with_breaks(texts: list[bytes]) -> pa.ListArray:
    """Tokenize each text into normalized words, with a break token after each sentence and at the end."""

    def normalize(text: bytes) -> bytes:
        padded = f" {decode_lowercase(text)} \n"
        joined = _SPELT_OUT.sub(
            lambda match: match[0][0] + "".join(filter(str.isalnum, match[0])), padded
        ).encode()
        for terminator in (b". ", b"! ", b"? "):
            joined = joined.replace(terminator, b"\n")
        return (
            joined.translate(None, _PUNCTUATION)
            .replace(b"\n", f" {_SENTENCE_BREAK} ".encode())
            .strip()
        )

    return pc.ascii_split_whitespace(pa.array(map(normalize, texts), pa.string()))


def _split_long_word(word: str) -> list[str]:
    return [
        word[start : start + _WORD_LETTERS]
        for start in range(0, len(word), _WORD_LETTERS)
    ]


def _training_sentence(tokens: pa.Array, start: int) -> str:
    """Extract the sentence at `start` for training, capping both word length and word count."""
    window = [*tokens[start : start + _SENTENCE_WORDS].to_pylist(), _SENTENCE_BREAK]
    return " ".join(
        [
            part
            for word in window[: window.index(_SENTENCE_BREAK)]
            for part in _split_long_word(word)
        ][: 2 * _SENTENCE_WORDS]
    )


def _document_frequencies(sample: DataFrame) -> DataFrame:
    """Count the toxic and clean texts that contain each word."""
    tokens = apply_text_udf(
        lambda texts: [_tokenize_with_breaks(texts)], "words array<string>"
    )["words"]
    words = sample.select("label", explode(array_distinct(tokens)).alias("word"))
    words = words.where(
        (col("word") != _SENTENCE_BREAK) & (F.length("word") <= _WORD_LETTERS)
    )
    return words.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
    )


def _stem_log_likelihood_ratios(counts: DataFrame) -> DataFrame:
    """Compute the log-likelihood ratio of each stem whose toxic share exceeds the threshold set by `_SUSPECT_ODDS`."""
    total_toxic, total_clean = (
        total or 1 for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    threshold = (
        _SUSPECT_ODDS * total_toxic / (_SUSPECT_ODDS * total_toxic + total_clean)
    )
    padded_word = concat("word", lit(" "))
    stems = array_distinct(
        array(*(left(padded_word, lit(length)) for length in _STEM_LENGTHS))
    )
    toxic, clean = F.sum("toxic"), F.sum("clean")
    share = toxic / (toxic + clean)
    ratio = toxic * log(share / threshold) + coalesce(
        clean * log((1 - share) / (1 - threshold)), lit(0)
    )
    return (
        counts.withColumn("stem", explode(stems))
        .groupBy("stem")
        .agg(when(share > threshold, ratio))
    )


def _collect_top_scores(scores: DataFrame) -> dict[str, float]:
    return dict(
        scores.toDF("key", "value")
        .where("value > 0")
        .orderBy(desc("value"), "key")
        .take(_MAX_COMMON_WORDS)
    )


def _collect_candidate_sentences(
    sample: DataFrame, scorer: SentenceScorer
) -> list[Row]:
    schema = "suspects array<struct<sentence: string, margin: double>>"
    return sample.select(
        "label",
        apply_text_udf(lambda texts: [scorer.suspects(texts)], schema)["suspects"],
    ).collect()


def _choose_landmarks(
    toxic: list[list[str]],
    classifier: SentenceClassifier | _StemScorer,
    common_words: dict[str, int],
    count: int,
) -> LandmarkKernel:
    """Select the words that most often score highest in toxic sentences, then the most similar common clean words."""
    words = sorted(set(chain.from_iterable(toxic)))
    scores = dict(zip(words, classifier.word_scores(words)))
    top_word_counts = Counter(
        sorted(max(sentence, key=scores.get) for sentence in toxic)
    )
    toxic_kernel = LandmarkKernel(
        [word for word, _ in top_word_counts.most_common(count // 2)]
    )
    clean_words = sorted(common_words.keys() - set(toxic_kernel.words))
    similarity = np.concatenate(
        [
            [],
            *(
                block.max(axis=1, initial=0)
                for block in toxic_kernel.kernel_blocks(clean_words)
            ),
        ]
    )
    ranking = np.argsort(
        -similarity * np.log1p([common_words[word] for word in clean_words]),
        kind="stable",
    )
    return LandmarkKernel(
        toxic_kernel.words
        + [clean_words[i] for i in ranking[: count - len(toxic_kernel.words)]]
    )


def _fit_classifier(
    toxic: list[list[str]],
    clean: list[list[str]],
    landmarks: LandmarkKernel,
    cost: float,
) -> SentenceClassifier:
    """Fit the SVM, augmenting each toxic sentence with two lower-cost variants: letter insertion and deletion."""
    rng = Random(0)

    def insert_letter(word: str) -> str:
        index = rng.randint(1, max(len(word) - 1, 1))
        return word[:index] + rng.choice(string.ascii_lowercase) + word[index:]

    def delete_letter(word: str) -> str:
        index = rng.randint(1, len(word) - 2) if len(word) > 5 else len(word)
        return word[:index] + word[index + 1 :]

    augmented = [
        list(map(augment, sentence))
        for augment in (insert_letter, delete_letter)
        for sentence in toxic
    ]
    sizes = len(toxic), len(augmented), len(clean)
    costs = np.repeat([cost, cost / 10, cost], sizes)
    return SentenceClassifier.fit(
        [*toxic, *augmented, *clean], np.repeat([1, 1, 0], sizes), costs, landmarks
    )
