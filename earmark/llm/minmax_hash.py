"""Shingle sets and their min-max signatures (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard similarity, and
the same holds for the maximum. Using both halves the number of permutations needed. Because the two values are
sampled without replacement, the estimate stays unbiased and has slightly lower variance.
"""

from __future__ import annotations

import math

import numpy as np
from xxhash import xxh3_64_intdigest

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Approximate per-band collision probability for a pair at the threshold. Determines the band size.
_BAND_AGREEMENT = 0.27


def split_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return (text or "").encode().lower().split()


def shingle_set(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    """Return all shingles of ``width`` words. Shorter text yields one shingle, and text without words yields none."""
    words = split_words(text)
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of the shingles in :func:`shingle_set`, in ascending order."""
    words = split_words(text)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return word_hashes
    hashes = np.zeros(max(1, len(words) - width + 1), np.uint64)
    for offset in range(min(width, len(words))):
        hashes = (hashes ^ word_hashes[offset : offset + len(hashes)]) * _MULTIPLIER
        hashes ^= hashes >> 29
    hashes.sort()
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]


class MinMaxHasher:
    """Min-max LSH with enough bands that a pair at ``threshold`` is missed with probability at most ``miss_rate``."""

    def __init__(self, threshold: float, miss_rate: float, seed: int = 0) -> None:
        similarity = min(threshold, 0.95)
        perms_per_band = max(1, round(math.log(_BAND_AGREEMENT, similarity) / 2))
        self.bands = math.ceil(
            math.log(miss_rate, 1 - similarity ** (2 * perms_per_band))
        )
        rng = np.random.default_rng(seed)
        # Multiplying by an odd number permutes the 32-bit values.
        self._permutations = (
            rng.integers(2**32, size=(self.bands * perms_per_band, 1), dtype=np.uint32)
            | 1
        )
        self._band_weights = (
            rng.integers(2**64, size=(self.bands, 2 * perms_per_band), dtype=np.uint64)
            | 1
        )

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the minimum and maximum of a non-empty set under each permutation."""
        values = hashes.astype(np.uint32)
        mins = np.uint32(2**32 - 1)
        maxes = np.uint32(0)
        for start in range(0, len(values), 1024):
            permuted = self._permutations * values[start : start + 1024]
            mins = np.minimum(mins, permuted.min(axis=1))
            maxes = np.maximum(maxes, permuted.max(axis=1))
        return np.column_stack([mins, maxes])

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band, or no keys for an empty set."""
        if not len(hashes):
            return np.zeros(0, np.int64)
        return (
            (self.signature(hashes).reshape(self.bands, -1) * self._band_weights)
            .sum(axis=1)
            .view(np.int64)
        )
