"""A compression-based text quality classifier.

One Zstandard dictionary is trained on good text and one on bad. A text that resembles the good examples compresses
better with the first. The difference in compressed size, per byte of text, is converted to a probability by a
logistic calibration fitted on held-out examples.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, greatest, lit, octet_length, substring

from ledgerlake.llm.frames import uniform, with_struct_fields
from ledgerlake.llm.tasks import apply_text_udf, text_as_bytes
from ledgerlake.llm.training import Calibration, labelled_sample

# Compress each passage independently; otherwise a long text would soon act as its own dictionary.
_PASSAGE_BYTES = 512

# Minimum training input for Zstandard. Below this, the raw examples are used as the dictionary.
_LEAST_PASSAGES, _LEAST_BYTES = 8, 1024


@dataclass(frozen=True)
class CompressionDictionaries:
    good: bytes
    bad: bytes
    level: int

    def advantage(self, texts: list[bytes]) -> np.ndarray:
        """Return the bytes saved by the good dictionary over the bad one, as a percentage of each text's length."""
        lengths = np.array([max(len(text), 1) for text in texts])
        return (
            100
            * (self._sizes(self.bad, texts) - self._sizes(self.good, texts))
            / lengths
        )

    def _sizes(self, dictionary: bytes, texts: list[bytes]) -> np.ndarray:
        compress = zstandard.ZstdCompressor(
            self.level,
            zstandard.ZstdCompressionDict(dictionary),
            write_content_size=False,
            write_dict_id=False,
        ).compress
        return np.array(
            [
                sum(len(compress(passage)) for passage in _split_passages(text))
                for text in texts
            ]
        )


@dataclass(frozen=True)
class QualityModel:
    dictionaries: CompressionDictionaries
    calibration: Calibration

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        advantage = self.dictionaries.advantage(texts)
        return self.calibration.probability(advantage[:, None]), advantage


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 6000,
    dictionary_bytes: int = 2**14,
    level: int = 3,
) -> QualityModel:
    """Fit a model on up to `max_per_label` good (1) and as many bad (0) documents from `labels` (doc_id, label).

    Half of the documents each contribute a random passage to their label's dictionary; the full texts of the rest are
    used for calibration. Unless both classes are present, every text gets the same score (0.5 with no examples).
    """
    sample = labelled_sample(docs, labels, max_per_label)
    is_training = uniform("text") < 0.5
    max_start = greatest(octet_length("text") - _PASSAGE_BYTES, lit(0)) + 1
    passage = substring(
        text_as_bytes(),
        ceil(uniform("label", "text") * max_start).cast("int"),
        _PASSAGE_BYTES,
    )
    examples = sorted(
        sample.where(is_training).select(uniform("text"), "label", passage).collect()
    )
    good, bad = (
        [bytes(text) for _, label, text in examples if label == target_label]
        for target_label in (1, 0)
    )
    dictionaries = _build_dictionaries(good, bad, dictionary_bytes, level)

    advantage = apply_text_udf(
        lambda texts: [dictionaries.advantage(texts)], "advantage double"
    )["advantage"]
    held_out = np.array(
        sorted(
            sample.where(~is_training).select(advantage, "label", "weight").collect()
        )
    ).reshape(-1, 3)
    return QualityModel(
        dictionaries,
        Calibration.fit(held_out[:, :1], held_out[:, 1], held_out[:, 2], prior=0.5),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or overwrite the columns `score` (the probability that a text is good) and `compression_advantage`.

    Each row is scored independently on its full text, so duplicate rows are preserved and ids are ignored. A null or
    empty text gets an advantage of 0 and the corresponding score.
    """
    return with_struct_fields(
        docs, apply_text_udf(model.score, "score double, compression_advantage double")
    )


def _split_passages(text: bytes) -> list[bytes]:
    """Split the text evenly into the fewest passages of at most `_PASSAGE_BYTES` bytes."""
    num_passages = -(-len(text) // _PASSAGE_BYTES)
    return [
        text[i * len(text) // num_passages : (i + 1) * len(text) // num_passages]
        for i in range(num_passages)
    ]


def _build_dictionaries(
    good: list[bytes], bad: list[bytes], size: int, level: int
) -> CompressionDictionaries:
    """Build both dictionaries with the same size and method, to avoid bias towards either class."""
    available_bytes = min(sum(map(len, good)), sum(map(len, bad)))
    if available_bytes < _LEAST_BYTES or min(len(good), len(bad)) < _LEAST_PASSAGES:
        return CompressionDictionaries(
            *(b"".join(passages)[:available_bytes] for passages in (good, bad)), level
        )
    size = min(size, available_bytes // 2)
    trained = (
        zstandard.train_dictionary(size, passages, k=64, d=6, level=level)
        for passages in (good, bad)
    )
    return CompressionDictionaries(
        *(dictionary.as_bytes() for dictionary in trained), level
    )
