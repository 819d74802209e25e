"""A support vector machine over sentences with a gap-weighted subsequence kernel (after Lodhi et al., 2002).

Two words are similar if they share three-character subsequences, with word boundaries counted as characters. Each
skipped character lowers a subsequence's weight, so `idxiot` stays close to `idiot`. The kernel of two sentences is the
sum of the kernels of their word pairs. The SVM uses a Nystroem approximation of this kernel, spanned by a few hundred
landmark words, so a sentence's margin is a sum of per-word scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

_DECAY = 0.7
_MAX_SKIPPED = 2

# The normalised kernel is raised to this power so that weak similarities do not accumulate over a sentence.
_POWER = 3

# A subsequence is packed into one integer: its word's index in the batch, three characters and the skip count.
_CHARACTER_BITS, _SKIP_BITS = 16, 2
_KEY_BITS = 3 * _CHARACTER_BITS

# Small enough for a batch's arrays to fit in the CPU cache.
_WORDS_PER_BATCH = 256
_SENTENCES_PER_BATCH = 2048
_NEWTON_STEPS = 12


class LandmarkKernel:
    """Computes the kernel between arbitrary words and a fixed list of landmark words."""

    def __init__(self, words: Sequence[str]) -> None:
        self.words = list(words)
        word_indices, keys, weights = _subsequence_features(self.words)
        order = np.argsort(keys, kind="stable")
        unique_keys, self._firsts, self._counts = np.unique(
            keys[order], return_index=True, return_counts=True
        )
        self._keys = np.append(unique_keys, 2**_KEY_BITS)
        self._owners = word_indices[order]
        self._weights = weights[order]

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark. Identical words score 1."""
        return np.vstack(
            [np.empty((0, len(self.words)), np.float32), *self.kernel_blocks(words)]
        )

    def kernel_blocks(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        for start in range(0, len(words), _WORDS_PER_BATCH):
            batch = words[start : start + _WORDS_PER_BATCH]
            word_indices, keys, weights = _subsequence_features(batch)
            key_indices = np.searchsorted(self._keys, keys)
            matched = np.flatnonzero(self._keys[key_indices] == keys)
            offsets = self._firsts[key_indices[matched]]
            counts = self._counts[key_indices[matched]]
            postings = np.arange(counts.sum()) + np.repeat(
                offsets - (counts.cumsum() - counts), counts
            )
            flat_indices = (
                np.repeat(word_indices[matched] * len(self.words), counts)
                + self._owners[postings]
            )
            products = np.repeat(weights[matched], counts) * self._weights[postings]
            cosines = np.bincount(
                flat_indices, products, len(batch) * len(self.words)
            ).astype(np.float32)
            yield reduce(np.multiply, [cosines] * _POWER).reshape(
                len(batch), len(self.words)
            )

    def sentence_kernel(self, sentences: Sequence[Sequence[str]]) -> np.ndarray:
        """Return the kernel matrix, with one row per sentence (a list of words) and one column per landmark."""
        vocabulary: dict[str, int] = {}
        encoded_sentences = [
            [vocabulary.setdefault(word, len(vocabulary)) for word in sentence]
            for sentence in sentences
        ]
        word_kernel = self.kernel(list(vocabulary))
        return np.array(
            [word_kernel[sentence].sum(axis=0) for sentence in encoded_sentences]
        )


@dataclass(frozen=True)
class SentenceClassifier:
    """A binary SVM. A sentence's margin is `bias` plus the sum of its `word_scores`; a positive margin predicts 1."""

    landmarks: LandmarkKernel
    coefficients: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        sentences: Sequence[Sequence[str]],
        labels: np.ndarray,
        costs: np.ndarray,
        landmarks: LandmarkKernel,
    ) -> SentenceClassifier:
        """Minimise the squared hinge loss, weighted per sentence by `costs`, with Newton's method (Chapelle, 2007)."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            landmarks.kernel(landmarks.words).astype(float)
        )
        whitening = (
            eigenvectors[:, eigenvalues > 1e-4]
            / np.sqrt(eigenvalues[eigenvalues > 1e-4])
        ).astype(np.float32)
        features = np.ones((len(sentences), whitening.shape[1] + 1), np.float32)
        for start in range(0, len(sentences), _SENTENCES_PER_BATCH):
            batch = slice(start, start + _SENTENCES_PER_BATCH)
            features[batch, :-1] = (
                landmarks.sentence_kernel(sentences[batch]) @ whitening
            )

        signs = np.where(labels == 1, 1, -1).astype(np.float32)
        weights = np.zeros(features.shape[1], np.float32)
        is_support = np.ones(len(signs), bool)
        for _ in range(_NEWTON_STEPS):
            hessian = np.eye(len(weights))
            rhs = np.zeros(len(weights))
            for rows in np.array_split(
                np.flatnonzero(is_support), is_support.sum() // _SENTENCES_PER_BATCH + 1
            ):
                sqrt_costs = np.sqrt(costs[rows], dtype=np.float32)
                weighted_features = features[rows] * sqrt_costs[:, None]
                hessian += weighted_features.T @ weighted_features
                rhs += weighted_features.T @ (sqrt_costs * signs[rows])
            weights = np.linalg.solve(hessian, rhs).astype(np.float32)
            is_support, was_support = signs * (features @ weights) < 1, is_support
            if (is_support == was_support).all() or not is_support.any():
                break
        return cls(landmarks, whitening @ weights[:-1], float(weights[-1]))

    def word_scores(self, words: Sequence[str]) -> np.ndarray:
        block_scores = (
            (block * self.coefficients).sum(axis=1)
            for block in self.landmarks.kernel_blocks(words)
        )
        return np.concatenate([np.empty(0), *block_scores])


def _subsequence_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse, L2-normalised feature vectors as (word indices, subsequence keys, weights), sorted by word and key."""
    padded_text = "".join(f" {word} " for word in words)
    codes = (
        np.frombuffer(padded_text.encode("utf-32-le"), np.uint32).astype(np.int64)
        % 2**_CHARACTER_BITS
    )
    word_indices = np.repeat(np.arange(len(words)), [len(word) + 2 for word in words])
    subsequences = []
    for num_skipped in range(_MAX_SKIPPED + 1):
        span = num_skipped + 2
        starts = np.flatnonzero(word_indices[:-span] == word_indices[span:])
        endpoint_bits = (
            word_indices[starts] << _KEY_BITS
            | codes[starts] << 2 * _CHARACTER_BITS
            | codes[starts + span]
        )
        subsequences += [
            (endpoint_bits | codes[starts + offset] << _CHARACTER_BITS) << _SKIP_BITS
            | num_skipped
            for offset in range(1, span)
        ]
    packed = np.sort(np.concatenate(subsequences))
    entries = packed >> _SKIP_BITS
    is_first = np.diff(entries, prepend=-1) != 0
    decays = _DECAY ** np.arange(2**_SKIP_BITS)
    weights = np.bincount(np.cumsum(is_first) - 1, decays[packed & 2**_SKIP_BITS - 1])
    word_indices = entries[is_first] >> _KEY_BITS
    keys = entries[is_first] & 2**_KEY_BITS - 1
    return (
        word_indices,
        keys,
        weights / np.sqrt(np.bincount(word_indices, weights * weights))[word_indices],
    )
