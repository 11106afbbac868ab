"""Chain seed matches between two texts, and align the texts along a chain."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress
from operator import ne
from typing import NamedTuple

import numpy as np

from eventpulse.llm.batches import mark_group_starts
from eventpulse.llm.hashing import BASE

# A seed match: its position in the text and in the source.
Anchor = tuple[int, int]

# Stop extending past the outer anchors after this many consecutive edits without a better score.
_MAX_EDITS_WITHOUT_GAIN = 8


@dataclass(frozen=True)
class PassageRules:
    """Thresholds and search parameters for shared passages. Lengths are in words."""

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 5
    max_gap: int = 60
    gap_cost: float = 0.1

    def __post_init__(self) -> None:
        if self.seed_words > self.min_words:
            raise ValueError("A seed must fit into the shortest passage.")

    @property
    def reach(self) -> int:
        """Maximum distance from a run to the nearest run that can extend it to a full passage."""
        return self.min_words + self.max_gap

    @property
    def min_source_words(self) -> int:
        """Minimum length of a passage in its source."""
        return int(self.min_words * self.min_identity)


class Alignment(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class FenwickMax:
    """Fenwick tree for O(log n) prefix-maximum queries. Updates can only increase values."""

    def __init__(self, size: int, min_value) -> None:
        self._least = min_value
        self._tree = [min_value] * size

    def raise_to(self, index: int, value) -> None:
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], value)
            index |= index + 1

    def before(self, index: int):
        prefix_max = self._least
        while index:
            prefix_max = max(prefix_max, self._tree[index - 1])
            index &= index - 1
        return prefix_max


def find_new_alignments(
    words: list[int], source: list[int], covered: np.ndarray, rules: PassageRules
) -> Iterator[Alignment]:
    """Yield alignments for chains that span uncovered words, updating ``covered`` in place."""
    pending = (
        _mark_candidate_words(words, source, rules.min_words, rules.min_identity)
        & ~covered
    )
    if not pending.any():
        return
    source_mask = _mark_candidate_words(
        source, words, rules.min_source_words, rules.min_identity
    ).tobytes()
    if 1 not in source_mask:
        return
    # Repetitive text produces a chain per diagonal, and bytes are much faster to search than arrays.
    pending = bytearray(pending)
    seed_length = rules.seed_words
    anchors = seed_matches(words, source, seed_length, rules.min_words)
    for chain in find_collinear_chains(
        anchors, seed_length, rules.max_gap + seed_length, rules.gap_cost
    ):
        (first, low), (last, high) = chain[0], chain[-1]
        if (
            pending.find(1, first, last + seed_length) < 0
            or source_mask.find(1, low, high + seed_length) < 0
        ):
            continue
        for alignment in align_chain(
            words, source, chain, rules.min_words, rules.min_identity
        ):
            start, end = alignment[:2]
            covered[start:end], pending[start:end] = True, bytes(end - start)
            yield alignment
        if 1 not in pending:
            return


def update_coverage(
    words: list[int], source: list[int], covered: np.ndarray, rules: PassageRules
) -> bool:
    """Mark passages shared with ``source`` in ``covered``, and return whether coverage increased.

    Only candidate ranges are aligned, which skips most chains in repetitive text.
    """
    initial_count = np.count_nonzero(covered)
    for start, end in _find_candidate_ranges(
        words, source, rules.min_words, rules.min_identity
    ):
        span = words[start:end]
        span_covered = covered[start:end]
        if span_covered.all():
            continue
        source_ranges = _find_candidate_ranges(
            source, span, rules.min_source_words, rules.min_identity
        )
        for source_span in dict.fromkeys(
            tuple(source[low:high]) for low, high in source_ranges
        ):
            if (
                list(find_new_alignments(span, list(source_span), span_covered, rules))
                and span_covered.all()
            ):
                break
    return np.count_nonzero(covered) > initial_count


def _find_candidate_ranges(
    words: list[int], source: list[int], min_words: int, min_identity: float
) -> list:
    mask = _mark_candidate_words(words, source, min_words, min_identity)
    return (
        np.flatnonzero(np.diff(mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )


def _mark_candidate_words(
    words: list[int], source: list[int], min_words: int, min_identity: float
) -> np.ndarray:
    """Flag words that could be in a passage, counting each word absent from the source as an edit."""
    hits = np.flatnonzero(
        np.frombuffer(bytes(map(set(source).__contains__, words)), bool)
    )
    # The span between two hits meets the identity threshold unless the surplus drops too far.
    surplus = np.arange(len(hits)) - min_identity * hits
    suffix_max = np.maximum.accumulate(surplus[::-1])
    end = hits[::-1][np.searchsorted(suffix_max, surplus + min_identity - 1 - 1e-6)] + 1
    ends = np.zeros(len(words), np.int64)
    ends[hits] = end * (end - hits >= min_words)
    return np.maximum.accumulate(ends) > np.arange(len(words))


def seed_matches(
    words: Sequence[int], source: Sequence[int], seed_length: int, min_words: int
) -> list[Anchor]:
    """Return sorted anchors along the maximal exact matches of at least ``seed_length`` words.

    A match of at least ``min_words`` is already a passage, so the matches it covers are skipped.
    """
    seed_index = defaultdict(dict)
    positions, source_positions = _find_match_starts(words, source, seed_length)
    for source_pos in source_positions:
        seed = tuple(source[source_pos : source_pos + seed_length])
        seed_index[seed].setdefault(
            source[source_pos - 1] if source_pos else None, []
        ).append(source_pos)
    short_matches = []
    long_matches = []
    covered_end = 0
    for pos in positions:
        seed = tuple(words[pos : pos + seed_length])
        for prev_word, starts in seed_index[seed].items() if seed in seed_index else ():
            for source_pos in () if pos and prev_word == words[pos - 1] else starts:
                if pos < covered_end and (
                    covered_end == len(words)
                    or (source_end := source_pos + covered_end - pos) >= len(source)
                    or words[covered_end] != source[source_end]
                ):
                    continue
                if (
                    end := pos + _count_matching_words(words, source, pos, source_pos)
                ) - pos < min_words:
                    short_matches.append((pos, end, source_pos))
                elif end > covered_end:
                    if long_matches and (
                        long_matches[-1][0] == pos
                        or len(long_matches) > 1
                        and long_matches[-2][1] >= pos
                    ):
                        long_matches.pop()
                    long_matches.append((pos, covered_end := end, source_pos))
    return sorted(
        (pos, source_pos + pos - start)
        for start, end, source_pos in short_matches + long_matches
        for pos in (*range(start, end - seed_length, seed_length), end - seed_length)
    )


def _find_match_starts(
    words: Sequence[int], source: Sequence[int], seed_length: int
) -> tuple[list[int], list[int]]:
    """Return the positions in each text where a maximal match can start.

    A position qualifies if its seed occurs in both texts and does not always follow the same word.
    """
    if min(len(words), len(source)) < seed_length:
        return [], []
    combined = np.array([*words, *source], np.int64).view(np.uint64)
    seed_hashes = combined[: len(combined) - seed_length + 1]
    for n in range(1, seed_length):
        seed_hashes = seed_hashes * BASE + combined[n : n + len(seed_hashes)]
    order = np.argsort(seed_hashes)
    group_starts = mark_group_starts(seed_hashes[order])
    in_source = order >= len(words)
    prev_differs = (
        mark_group_starts(combined[order - 1]) & ~group_starts
        | (order == 0)
        | (order == len(words))
    )
    flags = np.logical_or.reduceat(
        [prev_differs, in_source, ~in_source], np.flatnonzero(group_starts), axis=1
    )
    starts = np.sort(order[flags.all(axis=0)[np.cumsum(group_starts) - 1]])
    text_starts = starts[starts <= len(words) - seed_length]
    return text_starts.tolist(), (starts[starts >= len(words)] - len(words)).tolist()


def find_collinear_chains(
    anchors: Iterable[Anchor], seed_length: int, max_gap: int, gap_cost: float
) -> Iterator[list[Anchor]]:
    """Partition position-sorted anchors into collinear chains, highest score first.

    A chain's score is the number of words it covers, minus ``gap_cost`` per word skipped in either
    text. Chains are split at gaps longer than ``max_gap`` words. Each anchor is in exactly one chain.
    """
    runs = _group_diagonal_runs(anchors, max_gap)
    scores, predecessors = score_chains(runs, seed_length, gap_cost)
    unassigned = set(range(len(runs)))
    for run in sorted(unassigned, key=lambda run: -scores[run]):
        reversed_chain: list[Anchor] = []
        while run in unassigned and not (
            reversed_chain and _anchor_gap(runs[run][-1], reversed_chain[-1]) > max_gap
        ):
            unassigned.remove(run)
            reversed_chain += reversed(runs[run])
            run = predecessors[run]
        if reversed_chain:
            yield reversed_chain[::-1]


def _anchor_gap(earlier: Anchor, later: Anchor) -> int:
    return max(later[0] - earlier[0], later[1] - earlier[1])


def _group_diagonal_runs(anchors: Iterable[Anchor], max_gap: int) -> list[list[Anchor]]:
    """Group nearby anchors on the same diagonal into runs, ordered by start position."""
    runs, last_run_by_diagonal = [], {}
    for anchor in anchors:
        run = last_run_by_diagonal.get(diagonal := anchor[0] - anchor[1])
        if run is None or anchor[0] - run[-1][0] > max_gap:
            runs.append(run := [])
            last_run_by_diagonal[diagonal] = run
        run.append(anchor)
    return runs


def score_chains(
    runs: Sequence[Sequence[Anchor]], seed_length: int, gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the best score of a chain ending at each run, and each run's predecessor (-1 if none).

    The gap cost separates into one term for each adjacent run, so the best predecessor is a maximum
    over the runs that have ended in both texts. A sweep over the text inserts those runs into a
    Fenwick tree indexed by their end position in the source.
    """
    source_ends = sorted({run[-1][1] for run in runs})
    tree = FenwickMax(len(source_ends), (-math.inf, -1))
    pending = sorted(range(len(runs)), key=lambda run: runs[run][-1], reverse=True)
    scores, predecessors = [], []
    for run in runs:
        pos, source_pos = run[0]
        while runs[pending[-1]][-1][0] < pos:
            ended_run = pending.pop()
            end = runs[ended_run][-1]
            tree.raise_to(
                bisect_left(source_ends, end[1]),
                (scores[ended_run] + gap_cost * sum(end), ended_run),
            )
        best_score, predecessor = tree.before(bisect_left(source_ends, source_pos))
        gain = best_score - gap_cost * (pos + source_pos)
        scores.append(run[-1][0] - pos + seed_length + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else -1)
    return scores, predecessors


def align_chain(
    words: Sequence[int],
    source: Sequence[int],
    chain: Iterable[Anchor],
    min_words: int,
    min_identity: float,
) -> Iterator[Alignment]:
    """Yield the longest alignments along a chain that meet ``min_words`` and ``min_identity``.

    Gaps between anchors are aligned exactly; only the outer ends are extended heuristically. If the
    full chain has too many edits, its longest qualifying subchains are yielded instead.
    """
    runs = _find_exact_matches(words, source, chain)
    # With this penalty, an extension improves the score only if it meets min_identity on its own.
    edit_cost = 1 / (1 - min_identity) if min_identity < 1 else math.inf
    end_cache: dict[int, tuple[int, int, int]] = {}
    last_aligned, covered_end = -1, 0
    for first, (start, _, source_start, _, start_edits) in enumerate(runs):
        if last_aligned == len(runs) - 1:
            return
        left = _extend_alignment(
            words, source, start - 1, source_start - 1, -1, edit_cost
        )
        start = start - left[0]
        source_start = source_start - left[1]
        start_edits = start_edits - left[2]
        for last in range(len(runs) - 1, max(first - 1, last_aligned), -1):
            if last not in end_cache:
                _, end, _, source_end, end_edits = runs[last]
                right = _extend_alignment(words, source, end, source_end, 1, edit_cost)
                end_cache[last] = (
                    end + right[0],
                    source_end + right[1],
                    end_edits + right[2],
                )
            end, source_end, end_edits = end_cache[last]
            length = max(end - start, source_end - source_start)
            edits = end_edits - start_edits
            if end - start >= min_words and (length - edits) / length >= min_identity:
                if end > covered_end:
                    yield Alignment(start, end, source_start, source_end, edits)
                last_aligned = last
                covered_end = max(covered_end, end)
                break


def _find_exact_matches(
    words: Sequence[int], source: Sequence[int], chain: Iterable[Anchor]
) -> list[Alignment]:
    """Return disjoint exact matches at the anchors, with the cumulative edits of preceding gaps."""
    runs: list[Alignment] = []
    for pos, source_pos in chain:
        _, end, _, source_end, edits = runs[-1] if runs else (0, pos, 0, source_pos, 0)
        if pos < end and end - pos == source_end - source_pos:
            continue
        overlap = max(end - pos, source_end - source_pos, 0)
        pos = pos + overlap
        source_pos = source_pos + overlap
        if length := _count_matching_words(words, source, pos, source_pos):
            edits += edit_distance(words[end:pos], source[source_end:source_pos])
            runs.append(
                Alignment(pos, pos + length, source_pos, source_pos + length, edits)
            )
    return runs


def _slice_words(words: Sequence[int], at: int, step: int, count: int) -> Sequence[int]:
    """Return up to ``count`` words starting at index ``at``, in the direction of ``step``."""
    return (
        words[at : at + count]
        if step > 0
        else words[max(at + 1 - count, 0) : at + 1][::-1]
    )


def _count_matching_words(
    words: Sequence[int], source: Sequence[int], at: int, source_at: int, step: int = 1
) -> int:
    in_bounds = 0 <= at < len(words) and 0 <= source_at < len(source)
    if not in_bounds or words[at] != source[source_at]:
        return 0
    length, window_size = 0, 64
    while True:
        window = _slice_words(words, at + step * length, step, window_size)
        source_window = _slice_words(
            source, source_at + step * length, step, window_size
        )
        if len(window) < window_size or window != source_window:
            mismatches = compress(range(window_size), map(ne, window, source_window))
            return length + next(mismatches, min(len(window), len(source_window)))
        length = length + window_size
        window_size = min(2 * window_size, 512)


def edit_distance(words: Sequence[int], source: Sequence[int]) -> int:
    """Compute the word-level Levenshtein distance with the bit-parallel algorithm of Myers (1999)."""
    if set(words).isdisjoint(source):
        return max(len(words), len(source))
    position_masks: dict[int, int] = {}
    for pos, word in enumerate(source):
        position_masks[word] = position_masks.get(word, 0) | 1 << pos
    v_plus = full_mask = (1 << len(source)) - 1
    v_minus = 0
    for word in words:
        match_mask = position_masks.get(word, 0) | v_minus
        diag_zero = (((match_mask & v_plus) + v_plus) ^ v_plus) | match_mask
        h_plus = (v_minus | ~(diag_zero | v_plus)) << 1 | 1
        h_minus = (v_plus & diag_zero) << 1
        v_plus = (h_minus | ~(diag_zero | h_plus)) & full_mask
        v_minus = h_plus & diag_zero & full_mask
    return len(words) + v_plus.bit_count() - v_minus.bit_count()


def _can_improve_score(
    words: Sequence[int], source: Sequence[int], edit_cost: float
) -> bool:
    """Return whether extending could raise the score, counting words not in the source as edits."""
    source_vocab = set(source)
    edits = 1
    num_missing = 0
    for length, word in enumerate(words, 1):
        if word not in source_vocab:
            edits = num_missing = num_missing + 1
            if edits > _MAX_EDITS_WITHOUT_GAIN:
                return False
        if length >= edits * edit_cost - 1e-6:
            return True
    return False


def _extend_alignment(
    words: Sequence[int],
    source: Sequence[int],
    at: int,
    source_at: int,
    step: int,
    edit_cost: float,
) -> tuple[int, int, int]:
    """Return (text length, source length, edits) for the best extension from the given positions.

    Tracks the furthest-reaching point on each diagonal for each edit count (Ukkonen, 1985).
    """
    remaining = len(words) - at if step > 0 else at + 1
    source_remaining = len(source) - source_at if step > 0 else source_at + 1
    match_length = _count_matching_words(words, source, at, source_at, step)
    best = (match_length, match_length, 0)
    best_score = match_length
    cost = 0.0
    lookahead = int(
        min(
            _MAX_EDITS_WITHOUT_GAIN * (edit_cost + 1) + 2,
            max(remaining, source_remaining),
        )
    )
    window = _slice_words(words, at + step * match_length, step, lookahead)
    source_window = _slice_words(
        source, source_at + step * match_length, step, lookahead
    )
    if not (
        _can_improve_score(window, source_window, edit_cost)
        and _can_improve_score(source_window, window, edit_cost)
    ):
        return best
    frontier, edits = {0: match_length}, 0
    while frontier and edits <= best[2] + _MAX_EDITS_WITHOUT_GAIN:
        next_frontier: dict[int, int] = {}
        for diagonal, offset in frontier.items():
            limit = min(remaining, source_remaining - diagonal)
            source_pos = source_at + step * diagonal
            while (
                offset < limit
                and words[at + step * offset] == source[source_pos + step * offset]
            ):
                offset += 1
            if (score := min(offset, offset + diagonal) - cost) > best_score:
                best = (offset, offset + diagonal, edits)
                best_score = score
            if offset < limit:
                transitions = (
                    (diagonal - 1, offset + 1),
                    (diagonal, offset + 1),
                    (diagonal + 1, offset),
                )
                for next_diagonal, next_offset in transitions:
                    if next_offset > next_frontier.get(next_diagonal, -1):
                        next_frontier[next_diagonal] = next_offset
        frontier = next_frontier
        edits = edits + 1
        cost = cost + edit_cost
    return best
