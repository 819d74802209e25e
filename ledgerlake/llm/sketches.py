"""MinHash LSH bands and odd sketches of word shingles, and the exact Jaccard similarity they approximate.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) is a bitmap in which every MinHash sample flips one bit. Samples that
two texts share cancel in the XOR of their sketches, so its population count measures only the samples that differ.
For similar texts, this makes 64 bytes nearly as precise as the full MinHash signature.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import xxhash

_NUM_SAMPLES = 512
_SKETCH_BITS = 512
_SHINGLES_PER_BATCH = 256
_MATRIX_CELLS = 2**22


class ShingleSketcher:
    """Sketches and compares texts to find near-duplicates, defined by a Jaccard similarity of at least `threshold`.

    Texts are split on ASCII whitespace, with A-Z lower-cased. A text's shingle set is its distinct n-grams of
    `shingle_words` words, or a single shingle of all its words if it has fewer. The band count and the maximum sketch
    distance are chosen so that each misses a pair exactly at the threshold with probability at most `miss_rate`.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        miss_rate: float = 1e-6,
        band_rows: int = 6,
        seed: int = 0,
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.shingle_words = shingle_words
        self.band_rows = band_rows
        self.bands = (
            1
            if threshold == 1
            else math.ceil(math.log(miss_rate) / math.log1p(-(threshold**band_rows)))
        )
        if self.bands * band_rows > _NUM_SAMPLES:
            raise ValueError(
                f"A threshold of {threshold} needs fewer band_rows than {band_rows}"
            )
        self.max_distance = _distance_limit(threshold, miss_rate)
        rng = np.random.default_rng(seed)
        self._permutations = rng.integers(
            2**32, size=_NUM_SAMPLES, dtype=np.uint32
        ) | np.uint32(1)
        self._spreads = rng.integers(
            2**64, size=_NUM_SAMPLES, dtype=np.uint64
        ) | np.uint64(1)

    def sketch(self, texts: list[bytes]) -> tuple[list, list, list, list]:
        """Return each text's distinct shingle count, shingle set fingerprint, band keys and odd sketch."""
        shingle_sets = [self._hashed_set(text) for text in texts]
        signatures = (
            np.array([self._min_hashes(hashes) for hashes in shingle_sets])
            * self._spreads
        )
        band_keys = (
            signatures[:, : self.bands * self.band_rows]
            .reshape(len(texts), self.bands, -1)
            .sum(axis=2)
        )
        bit_indices = (signatures >> np.uint64(32)).astype(np.intp) % _SKETCH_BITS
        bit_indices += np.arange(len(texts))[:, None] * _SKETCH_BITS
        parity = (
            np.bincount(
                bit_indices.ravel(), minlength=len(texts) * _SKETCH_BITS
            ).reshape(len(texts), -1)
            & 1
        )
        return (
            [len(hashes) for hashes in shingle_sets],
            [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets],
            list(band_keys.view(np.int64)),
            [bits.tobytes() for bits in np.packbits(parity, axis=1)],
        )

    def may_be_near(self, sketches: Sequence[bytes]) -> np.ndarray:
        """Return whether each pair of odd sketches is close enough to be a near-duplicate candidate."""
        return sketch_distances(sketches) <= self.max_distance

    def are_near(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return whether each pair of non-blank texts meets the threshold, comparing full, unhashed shingle sets."""
        shingle_ids: dict[tuple[bytes, ...], int] = {}
        shingle_sets = [
            [
                shingle_ids.setdefault(shingle, len(shingle_ids))
                for shingle in self._shingles(text)
            ]
            for text in texts
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersections = _intersection_sizes(
            np.repeat(np.arange(len(shingle_sets)), sizes),
            np.concatenate(shingle_sets),
            len(shingle_sets),
        )
        np.fill_diagonal(intersections, sizes)
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return np.array(
            [
                (numerator + denominator) * row >= numerator * (size + sizes)
                for row, size in zip(intersections, sizes)
            ]
        )

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def _hashed_set(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = (
                hashes * np.uint64(0x9E3779B97F4A7C15)
                + word_hashes[offset : offset + len(hashes)]
            )
        hashes = np.sort(hashes)
        return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]

    def _min_hashes(self, hashes: np.ndarray) -> np.ndarray:
        odd_hashes = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        signature = np.full(_NUM_SAMPLES, 2**32 - 1, np.uint32)
        for start in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
            permuted = (
                odd_hashes[start : start + _SHINGLES_PER_BATCH, None]
                * self._permutations
            )
            np.minimum(signature, permuted.min(axis=0), out=signature)
        return signature


def sketch_distances(sketches: Sequence[bytes]) -> np.ndarray:
    """Return the pairwise Hamming distances between odd sketches."""
    words = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)
    distances = np.empty((len(words), len(words)), np.uint16)
    batch_size = max(1, _MATRIX_CELLS // 8 // words.size)
    for start in range(0, len(words), batch_size):
        diff_bits = words.T[:, start : start + batch_size, None] ^ words.T[:, None, :]
        distances[start : start + batch_size] = np.bitwise_count(diff_bits).sum(
            axis=0, dtype=np.uint16
        )
    return distances


def estimated_similarity(distances: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from sketch distances, returning 0 where the sketches look unrelated."""
    correlation = np.maximum(1 - 2 * distances / _SKETCH_BITS, 1e-9)
    return np.maximum(1 + _SKETCH_BITS / (4 * _NUM_SAMPLES) * np.log(correlation), 0)


def _distance_limit(threshold: float, miss_rate: float) -> int:
    """Return the smallest sketch distance that a pair at the threshold exceeds with probability at most `miss_rate`.

    Each sample differs with probability 1 - threshold, in which case it flips two random bits of the XOR.
    """
    set_bit_fraction = np.arange(_SKETCH_BITS + 1) / _SKETCH_BITS

    def flip_bit(pmf: np.ndarray) -> np.ndarray:
        return np.roll(pmf * (1 - set_bit_fraction), 1) + np.roll(
            pmf * set_bit_fraction, -1
        )

    pmf = (set_bit_fraction == 0).astype(float)
    for _ in range(_NUM_SAMPLES):
        pmf = threshold * pmf + (1 - threshold) * flip_bit(flip_bit(pmf))
    return int(np.flatnonzero(np.cumsum(pmf[::-1])[::-1] > miss_rate)[-1])


def _intersection_sizes(
    set_ids: np.ndarray, elements: np.ndarray, num_sets: int
) -> np.ndarray:
    """Compute the intersection size of each pair of different sets, using matrix products over shared elements only."""
    is_shared = np.bincount(elements) > 1
    shared_mask = is_shared[elements]
    set_ids = set_ids[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[elements[shared_mask]]
    intersections = np.zeros((num_sets, num_sets), np.int64)
    batch_size = min(_MATRIX_CELLS // num_sets, is_shared.sum() + 1)
    for start in range(0, is_shared.sum(), batch_size):
        in_batch = (columns >= start) & (columns < start + batch_size)
        membership = np.zeros((num_sets, batch_size), np.float32)
        membership[set_ids[in_batch], columns[in_batch] - start] = 1
        np.add(
            intersections,
            membership @ membership.T,
            out=intersections,
            casting="unsafe",
        )
    return intersections
