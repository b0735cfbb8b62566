"""Zstandard dictionaries for toxic and ordinary text, and their compression gains per word window.

Toxic documents consist almost entirely of ordinary words, so dictionaries built from each class's most frequent content
would differ only by noise. Training is therefore contrastive: the toxic dictionary gets the words that are far more
frequent in toxic text. Both get the ordinary words that resemble those, so that partial matches yield no gain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import zstandard

WINDOW_WORDS = 10

_SEPARATOR_TABLE = bytes(
    value if value > 0x7F or chr(value).isalnum() else 0x20 for value in range(256)
)

# Zstandard stores a block uncompressed unless it shrinks by several bytes. This suffix makes every window compressible.
_WINDOW_SUFFIX = b">>" + b"\x01" * 24

# A word or stem is toxic if the log-likelihood ratio for _TOXIC_LIFT times the ordinary rate exceeds _MIN_EVIDENCE.
_TOXIC_LIFT, _MIN_EVIDENCE = 30, 7.0
_STEM_BYTES = range(4, 9)
_WORDS_PER_DICTIONARY = 4_000


def tokenize(text: str | None) -> list[bytes]:
    """Split text into lowercase tokens made of letters, digits and non-ASCII characters."""
    return (text or "").lower().encode().translate(_SEPARATOR_TABLE).split()


@dataclass(frozen=True)
class Dictionaries:
    """Raw content of the ordinary and toxic compression dictionaries."""

    ordinary: bytes
    toxic: bytes

    def meter(self) -> Callable[[Sequence[bytes]], np.ndarray]:
        """Return a function computing the bytes saved per word window by the toxic dictionary over the ordinary one."""
        compress_ordinary = _build_compressor(self.ordinary)
        compress_toxic = _build_compressor(self.toxic)

        def compute_gains(words: Sequence[bytes]) -> np.ndarray:
            starts = range(0, len(words), WINDOW_WORDS)
            windows = (
                b"<<"
                + b">><<".join(words[start : start + WINDOW_WORDS])
                + _WINDOW_SUFFIX
                for start in starts
            )
            return np.array(
                [
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                    for window in windows
                ],
                np.int64,
            )

        return compute_gains


def train_dictionaries(
    words: np.ndarray, ordinary_counts: np.ndarray, toxic_counts: np.ndarray
) -> Dictionaries:
    """Train dictionaries from an array of byte strings and their ordinary and toxic document frequencies."""
    toxic_prior = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + ordinary_counts.sum() + 2
    )
    llr = toxic_counts * np.log(_TOXIC_LIFT) - (
        toxic_counts + ordinary_counts
    ) * np.log(1 + (_TOXIC_LIFT - 1) * toxic_prior)
    is_candidate = llr > _MIN_EVIDENCE
    for stem_length in _STEM_BYTES:
        stem_ids = np.unique(words.astype(f"S{stem_length}"), return_inverse=True)[1]
        is_candidate |= np.bincount(stem_ids, llr)[stem_ids] > _MIN_EVIDENCE
    is_toxic = is_candidate & (llr > 0)
    toxic_content = _build_dictionary_content(
        _sort_words_descending(words, llr, is_toxic)
    )

    compute_gains = Dictionaries(_build_dictionary_content([]), toxic_content).meter()
    ordinary_by_frequency = _sort_words_descending(
        words, ordinary_counts, ~is_toxic & (ordinary_counts > 0)
    )
    shared_content = _build_dictionary_content(
        word for word in ordinary_by_frequency if compute_gains([word])[0] > 0
    )
    # Put the shared content last in both dictionaries, so that its matches have the same offsets and encoding cost.
    return Dictionaries(shared_content, toxic_content + shared_content)


def _sort_words_descending(
    words: np.ndarray, scores: np.ndarray, mask: np.ndarray
) -> list[bytes]:
    return words[mask][np.argsort(-scores[mask], kind="stable")].tolist()


def _build_dictionary_content(ranked_words: Iterable[bytes]) -> bytes:
    """Concatenate the top words, highest-ranked last, with the same delimiters that enclose them in a window."""
    words = list(islice(ranked_words, _WORDS_PER_DICTIONARY))
    return b"".join(b"<<" + word + b">>\0" for word in reversed(words)) + bytes(16)


def _build_compressor(content: bytes) -> Callable[[bytes], bytes]:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=6,
        window_log=18,
        hash_log=17,
        chain_log=17,
        search_log=7,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress
