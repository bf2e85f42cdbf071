"""Logistic regression with FTRL-Proximal (McMahan et al., 2013) over hashed word n-grams and skip-grams."""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tarnhouse.llm.texts import iter_word_chunks

# Word offsets for each feature type: unigrams, bigrams, trigrams, and bigrams that skip one or two words.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 1, 2), (0, 2), (0, 3))

# The last feature type is the stem, a word prefix in this length range. It saturates at one per `_WORDS_PER_STEM` words.
SHORTEST_STEM, LONGEST_STEM = 4, 7
FEATURE_KINDS = len(NGRAM_OFFSETS) + 1
_WORDS_PER_STEM = 100

_MAX_NGRAM_OFFSET = max(offsets[-1] for offsets in NGRAM_OFFSETS)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_POWERS = np.cumprod(np.full(LONGEST_STEM, _HASH_MULTIPLIER))
_WIDE_PUNCTUATION = re.compile("[\u0080-\u00bf\u2000-\u206f\u3000-\u303f]")
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


class Features(NamedTuple):
    """A sparse feature vector: unique indices (`slots`), each with a value between 0 and 1."""

    slots: np.ndarray
    values: np.ndarray


def hashed_features(text: bytes, bits: int) -> Features:
    """Extract hashed features from an entire UTF-8 text, ignoring case and punctuation.

    N-gram features are binary, so long texts do not dilute them. Stems generalise to unseen forms of a word, but
    benign words also share them, so they are weighted by term frequency. Each feature type has its own `2 ** bits`
    indices, so the many rare trigrams cannot collide with unigrams and distort their weights.
    """

    def to_indices(hashes: np.ndarray, feature_type: int) -> np.ndarray:
        return (hashes >> np.uint64(64 - bits)).astype(np.uint32) + (
            feature_type << bits
        )

    normalised = _WIDE_PUNCTUATION.sub(
        " ", text.decode(errors="replace").lower()
    ).encode()
    ngrams = np.zeros(0, np.uint32)
    stems = []
    n_words = 0
    for words in iter_word_chunks(
        normalised.translate(_PUNCTUATION_TO_SPACE), _MAX_NGRAM_OFFSET
    ):
        ngrams = np.sort(
            np.concatenate(
                [
                    ngrams,
                    *map(to_indices, _ngram_hashes(words), range(len(NGRAM_OFFSETS))),
                ]
            )
        )
        ngrams = np.concatenate([ngrams[:1], ngrams[1:][ngrams[1:] != ngrams[:-1]]])
        new_words = words[_MAX_NGRAM_OFFSET:] if stems else words
        stems.append(to_indices(_stem_hashes(new_words), len(NGRAM_OFFSETS)))
        n_words += len(new_words)
    stems, counts = np.unique(np.concatenate(stems), return_counts=True)
    stem_freqs = np.minimum(counts * _WORDS_PER_STEM / (n_words + _WORDS_PER_STEM), 1)
    return Features(
        np.concatenate([ngrams, stems]),
        np.concatenate([np.ones(len(ngrams)), stem_freqs], dtype=np.float32),
    )


def _ngram_hashes(words: list[bytes]) -> Iterator[np.ndarray]:
    word_hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    for offsets in NGRAM_OFFSETS:
        ngram_hashes = np.zeros(max(len(words) - offsets[-1], 0), np.uint64)
        for offset in offsets:
            ngram_hashes = (
                ngram_hashes + word_hashes[offset : offset + len(ngram_hashes)]
            ) * _HASH_MULTIPLIER
        yield ngram_hashes


def _stem_hashes(words: list[bytes]) -> np.ndarray:
    """Compute a polynomial hash for every stem of each word, using a matrix of the words' leading code points."""
    prefixes = np.array(b" ".join(words).decode().split(" "), f"U{LONGEST_STEM}")
    code_points = prefixes.view(np.uint32).reshape(-1, LONGEST_STEM)
    hashes = np.cumsum(code_points * _HASH_MULTIPLIER_POWERS, axis=1)
    return hashes[:, SHORTEST_STEM - 1 :][code_points[:, SHORTEST_STEM - 1 :] != 0]


def sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)


class FtrlLearner:
    """Online learner with per-coordinate learning rates that decay as squared gradients accumulate.

    A weight stays exactly zero until its accumulated gradient exceeds its `l1`. The last weight is the intercept.
    """

    def __init__(
        self, l1: np.ndarray, rate: float, smoothing: float = 1.0, l2: float = 0.0
    ):
        self._l1 = np.append(l1, np.float32(0))
        self._rate = rate
        self._smoothing = smoothing
        self._l2 = l2
        self._pull, self._squares = np.zeros((2, len(self._l1)), np.float32)

    def learn(self, features: Features, label: int, sample_weight: float = 1.0) -> None:
        indices = np.append(features.slots, len(self._l1) - 1)
        values = np.append(features.values, np.float32(1))
        linear_accum = self._pull[indices]
        grad_sq_sum = self._squares[indices]
        weights = self._weights(linear_accum, grad_sq_sum, self._l1[indices])
        gradient = sample_weight * (sigmoid((weights * values).sum()) - label) * values
        sigma = (np.sqrt(grad_sq_sum + gradient**2) - np.sqrt(grad_sq_sum)) / self._rate
        self._pull[indices] = linear_accum + gradient - sigma * weights
        self._squares[indices] = grad_sq_sum + gradient**2

    def nonzero_weights(self) -> tuple[np.ndarray, np.ndarray]:
        indices = np.flatnonzero(np.abs(self._pull) > self._l1)
        return indices, self._weights(
            self._pull[indices], self._squares[indices], self._l1[indices]
        )

    def _weights(
        self, linear_accum: np.ndarray, grad_sq_sum: np.ndarray, l1: np.ndarray
    ) -> np.ndarray:
        return (np.clip(linear_accum, -l1, l1) - linear_accum) / (
            (self._smoothing + np.sqrt(grad_sq_sum)) / self._rate + self._l2
        )
