"""A gap-weighted subsequence kernel on words, and a support vector machine over its Nyström map.

Word similarity is measured by shared subsequences, each discounted for the characters it skips
(Lodhi et al., 2002). Inserting or deleting a character thus changes only part of the feature vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventpulse.llm.batches import expand_lengths, flatten_bytes, lengths_to_offsets
from eventpulse.llm.linear import fit_svm

_SLOT_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Sentinel that pads both ends of a word. It is outside the Unicode code point range.
_WORD_BOUNDARY = 0x110000
_WORD_BATCH_SIZE = 1024
# Kept small because each subsequence of a word may match hundreds of landmarks.
_MATCH_BATCH_SIZE = 32


@dataclass(frozen=True)
class SubsequenceKernel:
    """Counts subsequences of ``shortest`` to ``longest`` characters, including word boundaries.

    A subsequence that skips ``n`` characters (at most ``max_skipped``) has weight ``decay ** n``.
    Feature vectors are normalized by word length, so a word without repeated subsequences has norm 1.
    """

    shortest: int = 3
    longest: int = 5
    max_skipped: int = 2
    decay: float = 0.8

    def images(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield row indices, hashed subsequences and weights for each batch of equal-length words.

        The hashes form a matrix with one column per word. There is one weight per matrix row.
        """
        joined = flatten_bytes(words)[0].tobytes().decode()
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        lengths = pc.utf8_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        for length in np.unique(lengths[lengths + 2 >= self.shortest]):
            same_length_rows = np.flatnonzero(lengths == length)
            for rows in np.array_split(
                same_length_rows, math.ceil(len(same_length_rows) / _WORD_BATCH_SIZE)
            ):
                chars = code_points[offsets[rows] + np.arange(length)[:, None]]
                padded = np.pad(chars, ((1, 1), (0, 0)), constant_values=_WORD_BOUNDARY)
                yield rows, *self._subsequences(padded)

    def _subsequences(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chars = chars * _HASH_MULTIPLIER
        chars ^= chars >> 15
        prefixes, slots, weights = [(chars * _HASH_MULTIPLIER, 0)], [], []
        for size in range(2, self.longest + 1):
            next_chars = chars[size - 1 :]
            prefixes = [
                (
                    (hashes[: -1 - skip] ^ next_chars[skipped + skip :])
                    * _HASH_MULTIPLIER,
                    skipped + skip,
                )
                for hashes, skipped in prefixes
                for skip in range(self.max_skipped - skipped + 1)
            ]
            if size >= self.shortest:
                slots += [hashes >> (32 - _SLOT_BITS) for hashes, _ in prefixes]
                weights += [
                    np.full(len(hashes), self.decay**skipped)
                    for hashes, skipped in prefixes
                ]
        weights = np.concatenate(weights)
        return np.vstack(slots), (weights / np.linalg.norm(weights)).astype(np.float32)

    def entries(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features ``slot, row, weight`` for a small batch of words, sorted by slot."""
        groups = [
            np.broadcast_arrays(slots, rows, weights[:, None])
            for rows, slots, weights in self.images(words)
        ]
        slots, rows, weights = (
            np.concatenate(field, axis=None) for field in zip(*groups)
        )
        order = np.argsort(slots)
        return slots[order], rows[order], weights[order]

    def matrix(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Return the kernel matrix between ``words`` and ``landmarks``."""
        landmark_slots, columns, landmark_weights = self.entries(landmarks)
        kernel_matrix = np.zeros((len(words), len(landmarks)), np.float32)
        for start in range(0, len(words), _MATCH_BATCH_SIZE):
            slots, rows, word_weights = self.entries(
                words[start : start + _MATCH_BATCH_SIZE]
            )
            low = np.searchsorted(landmark_slots, slots)
            high = np.searchsorted(landmark_slots, slots, side="right")
            entry_idx, match_idx = expand_lengths(high - low)
            match_idx += low[entry_idx]
            flat_idx = (start + rows[entry_idx]) * len(landmarks) + columns[match_idx]
            np.add.at(
                kernel_matrix.reshape(-1),
                flat_idx,
                word_weights[entry_idx] * landmark_weights[match_idx],
            )
        return kernel_matrix


@dataclass(frozen=True)
class KernelMachine:
    """A kernel SVM. A word's margin is ``bias`` plus a weighted sum of its landmark kernel values."""

    kernel: SubsequenceKernel
    landmarks: list[str]
    coefficients: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        landmarks: list[str],
        words: list[str],
        labels: np.ndarray,
        costs: np.ndarray,
    ) -> KernelMachine:
        """Fit an SVM on ``words`` within the span of the landmarks (Williams and Seeger, 2001)."""
        landmark_array = pa.array(landmarks)
        eigenvalues, eigenvectors = np.linalg.eigh(
            kernel.matrix(landmark_array, landmark_array)
        )
        projection = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )
        features = kernel.matrix(pa.array(words), landmark_array)
        rank = projection.shape[1]
        for batch in np.split(
            features, range(_WORD_BATCH_SIZE, len(words), _WORD_BATCH_SIZE)
        ):
            batch[:, :rank] = batch @ projection
        svm = fit_svm(features[:, :rank], labels, costs)
        return cls(kernel, landmarks, projection @ svm.weights, svm.bias)


class WordScorer:
    """Scores words in bulk by summing a model's landmarks into one weight per subsequence."""

    def __init__(self, machine: KernelMachine) -> None:
        self._machine = machine
        self._table = np.zeros(1 << _SLOT_BITS, np.float32)
        if machine.landmarks:
            slots, rows, weights = machine.kernel.entries(pa.array(machine.landmarks))
            np.add.at(
                self._table,
                slots,
                (weights * machine.coefficients[rows]).astype(np.float32),
            )

    def __call__(self, words: pa.Array) -> np.ndarray:
        margins = np.full(len(words), self._machine.bias, np.float64)
        for rows, slots, weights in self._machine.kernel.images(words):
            margins[rows] += weights @ self._table.take(slots)
        return margins
