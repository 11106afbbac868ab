"""Vectorized 64-bit hashing of byte ranges, words and n-grams. Arithmetic is modulo 2 ** 64."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from eventpulse.llm.batches import flatten_bytes

# The multiplier must be odd to have an inverse modulo 2 ** 64.
BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix64(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Hash integers with the SplitMix64 finalizer; each salt gives an independent hash."""
    mixed = values.astype(np.uint64)
    mixed += (np.atleast_1d(salt).astype(np.uint64) + 1) * BASE
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the ``np.minimum`` or ``np.maximum`` of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width = current_width + step
    return values


@dataclass(frozen=True)
class Words:
    """Flattened words from a batch of texts, split on ASCII spaces and control characters."""

    data: np.ndarray  # concatenated bytes of the texts
    starts: np.ndarray  # start and end offsets of each word in data
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # text i spans word indices bounds[i]:bounds[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


class Hasher:
    """Polynomial rolling hash over array ranges. Caches powers, so reuse one instance per task."""

    def __init__(self) -> None:
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def ranges(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Hash ``values[start:end]`` for each range."""
        prefix_sums = self._prefix_sums(values)
        return mix64(
            (prefix_sums[ends] - prefix_sums[starts]) * self._inverse_powers[starts]
        )

    def grams(self, values: np.ndarray, length: int) -> np.ndarray:
        """Hash every n-gram of ``length`` consecutive values."""
        prefix_sums = self._prefix_sums(values)
        window_sums = prefix_sums[length:] - prefix_sums[:-length]
        return mix64(window_sums * self._inverse_powers[: len(window_sums)])

    def words(self, texts: pa.Array) -> Words:
        """Tokenize ``texts`` into words and hash each word."""
        data, offsets = flatten_bytes(texts)
        is_word_byte = data > ord(" ")
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        hashes = self.ranges(data, starts, ends)
        return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))

    def _prefix_sums(self, values: np.ndarray) -> np.ndarray:
        if len(values) >= len(self._powers):
            capacity = len(values) * 5 // 4 + 1
            self._powers = np.cumprod(np.full(capacity, BASE))
            self._inverse_powers = np.cumprod(np.full(capacity, _BASE_INVERSE))
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=prefix_sums[1:])
        return prefix_sums
