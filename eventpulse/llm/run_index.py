"""A run-length compressed Burrows-Wheeler transform with suffix samples at both ends of each run.

This is the r-index of Gagie, Navarro and Prezza (2020). Its size is proportional to the number of
runs, which is small for repetitive texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from eventpulse.llm.batches import mark_group_starts, lengths_to_offsets

_COMPARISON_BATCH_SIZE = 1 << 17


def concatenate_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts into one symbol array and return it with the text boundaries.

    Each text ends in a unique sentinel that sorts before all bytes, so no match crosses texts.
    """
    bounds = lengths_to_offsets([len(text) + 1 for text in texts])
    symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int32) + len(
        texts
    )
    symbols[bounds[1:] - 1] = np.arange(len(texts))
    return symbols, bounds


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The text must end in a unique sentinel."""
    size, bits = len(text), len(text).bit_length()
    rank = lengths_to_offsets(np.bincount(text))[text].astype(np.int32)
    tied = np.arange(size)
    rows = np.arange(size, dtype=np.int32)
    prefix_len = 1
    while len(tied):
        keys = rank[tied].astype(np.int64) << bits | rank.take(
            tied + prefix_len, mode="clip"
        )
        keys, tied = _sort_by_key(keys, tied, bits)
        is_group_start = mark_group_starts(keys)
        rank[tied] = np.maximum.accumulate(rows * is_group_start)
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied = tied[still_tied]
        rows = rows[still_tied]
        prefix_len = 2 * prefix_len
    suffixes = np.empty(size, np.int64)
    suffixes[rank] = np.arange(size)
    return suffixes


def _sort_by_key(keys: np.ndarray, positions: np.ndarray, bits: int):
    """Sort ``keys`` and ``positions`` by key.

    Packs both into one integer when they fit, since ``sort`` is several times faster than
    ``argsort``.
    """
    if 3 * bits < 64:
        packed = np.sort(keys << bits | positions)
        return packed >> bits, packed & ((1 << bits) - 1)
    order = np.argsort(keys)
    return keys[order], positions[order]


@dataclass(frozen=True)
class RunIndex:
    """The runs of a text's BWT, with suffix array samples at each run's first and last row."""

    symbols: np.ndarray
    lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def build(cls, text: np.ndarray) -> RunIndex:
        suffixes = build_suffix_array(text)
        bwt = text[suffixes - 1]
        starts = np.flatnonzero(mark_group_starts(bwt))
        ends = np.append(starts[1:], len(text))
        return cls(bwt[starts], ends - starts, suffixes[starts], suffixes[ends - 1])

    def matching_statistics(self, text: np.ndarray) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position.

        The longest match is always with an adjacent suffix array row. Within a run, adjacent rows
        are preceded by the same symbol, so their match is a suffix of the match one position
        earlier. Suffixes are therefore compared only at run boundaries, and a single pass in text
        order propagates each match's end to the positions after its sample.
        """
        below = self.first_samples[1:]
        above = self.last_samples[:-1]
        lcp = _common_prefix_lengths(text, below, above)
        match_end = np.zeros(self.lengths.sum(), np.int64)
        match_end[below] = below + lcp
        match_end[above] = np.maximum(match_end[above], above + lcp)
        return np.maximum(np.maximum.accumulate(match_end) - np.arange(len(text)), 0)


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix pair.

    Comparisons are vectorized, and the window widens as fewer pairs still match.
    """
    lcp = np.zeros(len(left), np.int64)
    active, prefix_len = np.arange(len(left)), 0
    while len(active):
        width = max(1, min(prefix_len, _COMPARISON_BATCH_SIZE // len(active)))
        offsets = np.arange(prefix_len, prefix_len + width)[:, None]
        is_equal = text.take(left[active] + offsets, mode="clip") == text.take(
            right[active] + offsets, mode="clip"
        )
        num_matched = (
            np.logical_and.accumulate(is_equal).sum(axis=0)
            if width > 1
            else is_equal[0]
        )
        lcp[active] += num_matched
        active = active[num_matched == width]
        prefix_len = prefix_len + width
    return lcp
