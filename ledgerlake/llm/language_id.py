"""Language identification using a mixture model (based on Lui, Lau and Baldwin, 2014).

Each language is a distribution over hashed byte n-grams, counted over all training documents. A text is a sequence of
short segments, each drawn from one language. Expectation-maximisation (EM) estimates the language proportions, and
languages are then added greedily to the text's language set if they improve the log-likelihood by more than a penalty.
A uniform background distribution accounts for text in languages not seen during training.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, col, lit, struct, when

from ledgerlake.llm.frames import unique_column_name, with_struct_fields
from ledgerlake.llm.tasks import (
    chunk_texts,
    decode_lowercase,
    apply_text_udf,
    text_as_bytes,
)

UNDETERMINED = "und"

# Together with the bucket count, this caps the model sent to each task at 128 MB.
MAX_LANGUAGES = 255

_NGRAM_ORDERS = (2, 4)
_BUCKET_BITS = 17
_NUM_BUCKETS = 2**_BUCKET_BITS
_SEGMENT_BYTES = 32
_SLICE_BYTES = 2**18
_EM_STEPS = 8

# Skip candidate languages that account for fewer than this many segments of a text.
_MIN_SEGMENTS = 0.25

_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_PADDING = max(_NGRAM_ORDERS) - 1


@dataclass(frozen=True)
class LanguageProfiles:
    """`log_probs` has one row per language plus a final uniform row; its last column is the padding bucket and is 0."""

    languages: tuple[str, ...]
    log_probs: np.ndarray

    def infer(
        self, texts: list[bytes], penalty: float
    ) -> tuple[list, np.ndarray, list]:
        """Return each text's primary language, confidence score, and detected languages with their shares."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)
        padded = [_normalize_and_pad(text) for text in texts]
        lengths = np.array([len(text) // _SEGMENT_BYTES for text in padded])
        evidence = np.hstack(
            [self._segment_evidence(buckets) for buckets in _ngram_buckets(padded)]
        )
        shares = _select_language_mixture(
            np.exp(np.maximum(evidence - evidence.max(axis=0), -60)), lengths, penalty
        )[:-1]

        totals = np.add.reduceat(
            evidence[:-1], np.cumsum(lengths) - lengths, axis=1, dtype=np.float64
        )
        primary = np.where(
            shares.any(axis=0), shares.argmax(axis=0), totals.argmax(axis=0)
        )
        text_idx = np.arange(len(texts))
        unselected_odds = np.where(
            shares == 0, np.exp(np.minimum(totals - totals[primary, text_idx], 0)), 0
        ).sum(axis=0)
        mixtures = [
            [
                (self.languages[index], column[index])
                for index in np.argsort(-column, kind="stable")
                if column[index]
            ]
            for column in shares.T
        ]
        return (
            [self.languages[index] for index in primary],
            shares[primary, text_idx] / (1 + unselected_odds),
            mixtures,
        )

    def _segment_evidence(self, buckets: np.ndarray) -> np.ndarray:
        # Each byte appears in sum(_NGRAM_ORDERS) n-grams, so weight them to count it only once.
        byte_weights = np.full(_SEGMENT_BYTES, 1 / sum(_NGRAM_ORDERS), np.float32)
        by_segment = buckets.reshape(len(_NGRAM_ORDERS), -1, _SEGMENT_BYTES)
        return np.array(
            [
                (row.take(by_segment) @ byte_weights).sum(axis=0)
                for row in self.log_probs
            ]
        )


def fit_language_profiles(docs: DataFrame) -> LanguageProfiles:
    """Fit a profile for each `lang` from n-gram counts over the full `text` of its documents.

    Rows with a null or `und` language, or with no letters in the text, are ignored; duplicates are counted each time.
    Counts are pre-aggregated per partition, so a dominant language does not become a hot key.
    """
    training_docs = docs.where((col("lang") != UNDETERMINED) & _has_letter())
    language_rows = (
        docs.where(col("lang") != UNDETERMINED)
        .select("lang")
        .distinct()
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"More than {MAX_LANGUAGES} languages; is `lang` the right column?"
        )
    languages = sorted(row.lang for row in language_rows)
    if not languages:
        return LanguageProfiles((), np.empty((0, 0)))

    indexed = training_docs.select(
        (array_position(lit(languages), col("lang")) - 1).alias("language"),
        text_as_bytes(),
    )
    cells = (
        indexed.mapInArrow(_count_ngrams, "cell int, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((len(languages), _NUM_BUCKETS))
    counts.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    seen = counts.any(axis=1)
    return LanguageProfiles(
        tuple(name for name, is_seen in zip(languages, seen) if is_seen),
        _smooth_counts(counts[seen]),
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float = 8.0
) -> DataFrame:
    """Add or replace lang_pred, score and languages, computed independently from each document's full text.

    `languages` lists the selected languages and their shares in descending order; lang_pred is the primary language.
    The score is its share, reduced when an unselected language fits about as well, and is near 0 for an unseen
    language. Each additional language must improve the log-likelihood by `penalty` plus half the log of the segment
    count. Ties are broken by language name. Text that is null or has no letters gets `und` with score 0, as does all
    text if `profiles` is empty. Duplicate rows are preserved.
    """
    return with_struct_fields(docs, _predict_language(profiles, penalty))


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    wanted: Collection[str] | None = None,
    min_score: float = 0.5,
    penalty: float = 8.0,
) -> DataFrame:
    """Keep rows, unchanged, whose primary language is in `wanted` (default: all trained) and meets `min_score`."""
    temp_col = unique_column_name(docs, "identified")
    prediction = col(temp_col)
    wanted = list(profiles.languages if wanted is None else wanted)
    is_accepted = prediction["lang_pred"].isin(wanted) & (
        prediction["score"] >= min_score
    )
    return (
        docs.withColumn(temp_col, _predict_language(profiles, penalty))
        .where(is_accepted)
        .drop(temp_col)
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _predict_language(profiles: LanguageProfiles, penalty: float) -> Column:
    mixture_type = "array<struct<lang: string, share: double>>"
    prediction = apply_text_udf(
        lambda texts: profiles.infer(texts, penalty),
        f"lang_pred string, score double, languages {mixture_type}",
    )
    undetermined = struct(
        lit(UNDETERMINED).alias("lang_pred"),
        lit(0.0).alias("score"),
        array().cast(mixture_type).alias("languages"),
    )
    return when(_has_letter(), prediction).otherwise(undetermined)


def _normalize_and_pad(text: bytes) -> bytes:
    """Lowercase the text, delimit words with single spaces and zero-pad to a multiple of the segment size."""
    words = b" %b " % b" ".join(
        decode_lowercase(text).encode().translate(_LETTER_TRANSLATION_TABLE).split()
    )
    return words + bytes(_PADDING + -(len(words) + _PADDING) % _SEGMENT_BYTES)


def _ngram_buckets(padded: list[bytes]) -> Iterator[np.ndarray]:
    """Yield a matrix of n-gram hash buckets for each input slice, with a row per order and a column per byte."""
    data = np.frombuffer(b"".join([*padded, bytes(_PADDING)]), np.uint8)
    for start in range(0, len(data) - _PADDING, _SLICE_BYTES):
        chunk = data[start : start + _SLICE_BYTES + _PADDING]
        size = len(chunk) - _PADDING
        four_grams = np.ndarray(size, "<u4", chunk, strides=(1,))
        buckets = np.empty((len(_NGRAM_ORDERS), size), np.intp)
        for row, order in zip(buckets, _NGRAM_ORDERS):
            ngrams = four_grams & np.uint32(256**order - 1)
            row[:] = ngrams * np.uint32(0x9E3779B1) >> np.uint32(32 - _BUCKET_BITS)
            row[(chunk[:size] == 0) | (chunk[order - 1 : order - 1 + size] == 0)] = (
                _NUM_BUCKETS
            )
        yield buckets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, np.ndarray] = {}
    for languages, texts in (batch.columns for batch in batches):
        for language in pc.unique(languages).to_pylist():
            total = counts.setdefault(language, np.zeros(_NUM_BUCKETS + 1, np.int64))
            for chunk in chunk_texts(texts.filter(pc.equal(languages, language))):
                for buckets in _ngram_buckets(
                    [_normalize_and_pad(text) for text in chunk]
                ):
                    total += np.bincount(buckets.ravel(), minlength=_NUM_BUCKETS + 1)
    for language, total in counts.items():
        nonzero = np.flatnonzero(total[:_NUM_BUCKETS])
        yield pa.record_batch(
            {
                "cell": (language * _NUM_BUCKETS + nonzero).astype(np.int32),
                "count": total[nonzero],
            }
        )


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Return Witten-Bell smoothed log probabilities, with a uniform row and a padding column appended."""
    n_distinct = np.count_nonzero(counts, axis=1, keepdims=True)
    log_probs = np.zeros((len(counts) + 1, _NUM_BUCKETS + 1), np.float32)
    log_probs[:-1, :-1] = np.log(
        (counts + n_distinct / _NUM_BUCKETS)
        / (counts.sum(axis=1, keepdims=True) + n_distinct)
    )
    log_probs[-1, :-1] = -np.log(_NUM_BUCKETS)
    return log_probs


def _select_language_mixture(
    likelihoods: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Compute shares (languages x texts) from likelihoods (languages x segments); unselected languages get 0."""
    languages = np.arange(len(likelihoods))[:, None]
    initial_shares, _ = _estimate_proportions(
        likelihoods, lengths, np.ones((len(likelihoods), len(lengths)), bool)
    )
    top_ranked, *remaining = np.argsort(-initial_shares, axis=0, kind="stable")
    selected = languages == top_ranked
    shares, log_lik = _estimate_proportions(likelihoods, lengths, selected, steps=0)
    for candidates in remaining:
        eligible = (
            initial_shares[candidates, np.arange(len(lengths))] * lengths
            >= _MIN_SEGMENTS
        )
        if not eligible.any():
            break
        expanded = (selected | (languages == candidates))[:, eligible]
        new_shares, new_log_lik = _estimate_proportions(
            likelihoods[:, np.repeat(eligible, lengths)], lengths[eligible], expanded
        )
        improved = (
            new_log_lik - log_lik[eligible] > penalty + np.log(lengths[eligible]) / 2
        )
        text_idx = np.flatnonzero(eligible)[improved]
        selected[:, text_idx], shares[:, text_idx], log_lik[text_idx] = (
            expanded[:, improved],
            new_shares[:, improved],
            new_log_lik[improved],
        )
    return shares


def _estimate_proportions(
    likelihoods: np.ndarray,
    lengths: np.ndarray,
    allowed: np.ndarray,
    steps: int = _EM_STEPS,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each text's allowed languages and return their shares and the text's log-likelihood."""
    starts = np.cumsum(lengths) - lengths
    shares = allowed / allowed.sum(axis=0)
    for _ in range(steps):
        joint = likelihoods * np.repeat(shares, lengths, axis=1)
        shares = np.add.reduceat(joint / joint.sum(axis=0), starts, axis=1) / lengths
    return shares, np.add.reduceat(
        np.log((likelihoods * np.repeat(shares, lengths, axis=1)).sum(axis=0)), starts
    )
