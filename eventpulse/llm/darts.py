"""DartMinHash (Christiani, 2020): weighted MinHash signatures for sparse sets.

For each element, a Poisson process generates points ("darts") in the weight-rank plane. The process
is seeded by hashing, so it is identical across sets. A dart hits a set if it lies below the set's
weight for that element. Each dart maps to one signature coordinate, which keeps the lowest-ranked
hit. Two sets then agree on a coordinate with probability equal to their weighted Jaccard similarity.
A signature takes about ``size * log(size)`` darts instead of ``size`` hashes per element.
"""

from __future__ import annotations

import math

import numpy as np

from eventpulse.llm.batches import expand_lengths
from eventpulse.llm.hashing import mix64

# Poisson(1) CDF for the number of darts in a region of unit area.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(count) for count in range(12)])
_RANK_BITS = 44
_NO_DART = np.iinfo(np.uint64).max


def compute_dart_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Return a signature of length ``size`` for each set of hashed, weighted elements.

    ``offsets`` delimits the sets. Each coordinate stores its minimum dart rank, which identifies the
    dart. All empty sets get the same signature.
    """
    num_sets = len(offsets) - 1
    element_idx, level = expand_lengths(np.ceil(weights).astype(np.int64))
    set_ids = expand_lengths(np.diff(offsets))[0][element_idx]
    column_hashes = mix64(elements[element_idx], level)
    coverage = weights[element_idx] - level

    set_weights = np.bincount(set_ids, np.minimum(coverage, 1), num_sets)
    target_darts = size * (math.log(size) + 1)
    num_strips = np.ceil(
        np.divide(
            target_darts, set_weights, out=np.zeros(num_sets), where=set_weights > 0
        )
    ).astype(np.int64)
    min_ranks = np.full(num_sets * size, _NO_DART)
    iteration = 0
    while len(set_ids):
        column_idx, strip = expand_lengths(num_strips[set_ids])
        strip += iteration * num_strips[set_ids[column_idx]]
        region_hashes = mix64(column_hashes[column_idx], strip)
        region_idx, dart_idx = expand_lengths(_hash_to_poisson(region_hashes))
        darts = mix64(region_hashes[region_idx], dart_idx)
        column_idx = column_idx[region_idx]
        rank = strip[region_idx].astype(np.uint64) << _RANK_BITS | darts >> (
            64 - _RANK_BITS
        )
        partial_idx = np.flatnonzero((coverage < 1)[column_idx])
        rank[
            partial_idx[
                _hash_to_uniform(mix64(darts[partial_idx]))
                >= coverage[column_idx[partial_idx]]
            ]
        ] = _NO_DART
        coordinate = ((darts & 0xFFFFF) * size >> 20).view(np.int64)
        np.minimum.at(min_ranks, set_ids[column_idx] * size + coordinate, rank)

        incomplete = (min_ranks.reshape(num_sets, size) == _NO_DART).any(axis=1)[
            set_ids
        ]
        set_ids = set_ids[incomplete]
        column_hashes = column_hashes[incomplete]
        coverage = coverage[incomplete]
        iteration += 1
    return min_ranks.reshape(num_sets, size)


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 11).view(np.int64) * 2.0**-53


def _hash_to_poisson(hashes: np.ndarray) -> np.ndarray:
    samples = _hash_to_uniform(hashes)
    counts = np.zeros(len(hashes), np.uint8)
    for threshold in _POISSON_CDF:
        counts += samples >= threshold
    return counts
