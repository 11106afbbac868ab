"""Detect benchmark contamination in documents using approximate string matching.

An item allowed ``k`` edits is split into ``k + 1`` segments, so any match must contain at least
one segment exactly. An Aho-Corasick automaton finds all segments in one pass, and Myers's
bit-parallel edit distance verifies the hits in two stages (Navarro and Baeza-Yates, 1999): if
segments are grouped, some group of ``g`` segments has fewer than ``g`` edits, and the check for
groups that fit in one machine word can be vectorized across hits. Only the hits that pass this
prefilter are verified against the full item.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpulse.llm.batches import merge_spans, lengths_to_offsets
from eventpulse.llm.corpus import assign_block, map_text_chunks, sanitized_text
from eventpulse.operators.joins import join_lookup, union_all
from eventpulse.session import materialize

_MATCHES_TYPE = "array<struct<item_id:long,distance:int>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "distance": pa.int32()})
)
_WORD_BITS = 64
# The prefilter buckets characters into this many classes; collisions only add false positives.
_NUM_CHAR_CLASSES = 128
# Each hit is checked once per item with that segment, and thousands may share a common phrase.
_CHECK_BATCH_SIZE = 1 << 13


def find_contamination(
    docs_df: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the ``matches`` (item and edit distance) of each row.

    Reads ``doc_id`` and ``text`` from ``docs_df``, and ``item_id`` and ``text`` from ``benchmark``.
    Both texts are lowercased and their whitespace is collapsed. An item matches if some substring
    of the document is within ``floor(error_rate * length)`` edits of it. Items that are null or
    shorter than ``min_chars`` would match by chance and are ignored; duplicate items count once.
    A null text matches nothing. The benchmark is sent to the tasks in blocks of about
    ``block_chars`` characters, with one scan of ``docs_df`` per block. With multiple blocks, only
    the matches are materialized and joined back to the rows.
    """
    matched_df = _with_matches(docs_df.select("doc_id", "text"), benchmark, **options)
    return matched_df.select(
        "row.doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def drop_contaminated(docs_df: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows of ``docs_df`` that ``find_contamination`` flags, preserving all columns."""
    return (
        _with_matches(docs_df, benchmark, **options)
        .filter(F.size("matches") == 0)
        .select("row.*")
    )


def _with_matches(
    docs_df: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = 20,
    block_chars: int = 1 << 21,
) -> DataFrame:
    if not 0 <= error_rate < 1 or min_chars < 1:
        raise ValueError(
            "error_rate must lie in [0, 1) and min_chars must be positive."
        )
    items_df = materialize(
        benchmark.select(F.col("item_id").cast("long"), sanitized_text()).distinct()
    )
    num_blocks = math.ceil(
        (items_df.agg(F.sum(F.length("text"))).first()[0] or 1) / block_chars
    )

    def match_block(block: int) -> Column:
        block_items = [
            tuple(item)
            for item in items_df.filter(
                assign_block("text", num_blocks) == block
            ).collect()
        ]
        return map_text_chunks(
            partial(BenchmarkMatcher, block_items, error_rate, min_chars),
            _MATCHES_TYPE,
            size=1 << 20,
        )

    row = F.struct("*").alias("row")
    digest = F.sha2(sanitized_text(), 256).alias("digest")
    if num_blocks == 1:
        return docs_df.select(row, F.sort_array(match_block(0)).alias("matches"))

    matches_df = union_all(
        materialize(
            docs_df.select(
                digest, F.explode(match_block(block)).alias("match")
            ).distinct()
        )
        for block in range(num_blocks)
    )
    lookup_df = matches_df.groupBy("digest").agg(
        F.sort_array(F.collect_list("match")).alias("matches")
    )
    joined_df = join_lookup(
        docs_df.select(row, digest), materialize(lookup_df), ["digest"], "left"
    )
    return joined_df.select("row", F.coalesce("matches", F.array()).alias("matches"))


def myers_distances(columns: Iterable, length, full_mask) -> Iterator:
    """Yield a pattern's minimum edit distance to a substring ending at each text position.

    ``columns`` provides, for each text character, a bitmask of the matching pattern positions;
    ``full_mask`` has all ``length`` bits set. Values may be arbitrary-precision integers, or
    unsigned arrays to vectorize multiple searches.
    """
    vert_pos = full_mask
    vert_neg = 0
    distance = length
    last_bit = length - 1
    for match_mask in columns:
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance = distance + (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(horiz_pos | diag_zero)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
        yield distance


def _build_position_masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = defaultdict(int)
    for position, character in enumerate(pattern):
        masks[character] |= 1 << position
    return masks


def _normalize(text: str) -> str:
    return " ".join(text.lower().split())


class BenchmarkMatcher:
    """Approximate matcher that indexes a block of benchmark items by segment."""

    def __init__(
        self, items: list[tuple[int, str]], error_rate: float, min_chars: int
    ) -> None:
        normalized = ((item_id, _normalize(text)) for item_id, text in items)
        self._items = [
            (item_id, text, int(error_rate * len(text)))
            for item_id, text in normalized
            if len(text) >= min_chars
        ]
        postings, patterns = defaultdict(list), []
        for item_idx, (_, text, max_edits) in enumerate(self._items):
            segments = list(
                pairwise(len(text) * i // (max_edits + 1) for i in range(max_edits + 2))
            )
            segments_per_group = max(
                1, _WORD_BITS // math.ceil(len(text) / len(segments))
            )
            for group in np.array_split(
                segments, math.ceil(len(segments) / segments_per_group)
            ):
                group_start, group_end = group[0, 0], group[-1, 1]
                patterns.append(text[group_start:group_end][:_WORD_BITS])
                for start, end in group:
                    posting = (
                        item_idx,
                        end,
                        len(patterns) - 1,
                        end - group_start,
                        len(group) - 1,
                    )
                    postings[text[start:end]].append(posting)

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for segment_idx, segment in enumerate(postings):
            self._automaton.add_word(segment, segment_idx)
        self._automaton.make_automaton()
        self._uses = np.array(list(chain.from_iterable(postings.values())))
        self._use_bounds = lengths_to_offsets(
            [len(posting_list) for posting_list in postings.values()]
        )
        self._group_lengths = np.array(
            [len(pattern) for pattern in patterns], np.uint64
        )
        self._group_bits = np.zeros((len(patterns), _NUM_CHAR_CLASSES), np.uint64)
        for group, pattern in enumerate(patterns):
            for character, mask in _build_position_masks(pattern).items():
                self._group_bits[group, ord(character) % _NUM_CHAR_CLASSES] |= mask

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the ``(item_id, distance)`` matches of each text."""
        normalized = [_normalize(text) for text in texts.to_pylist()]
        joined = "\n".join(normalized)
        offsets = lengths_to_offsets([len(text) + 1 for text in normalized])
        candidate_spans = defaultdict(list)
        for end, item_idx, segment_end in self._plausible_hits(joined):
            row = np.searchsorted(offsets, end - 1, side="right") - 1
            _, text, max_edits = self._items[item_idx]
            start = end - segment_end - offsets[row]
            candidate_spans[row, item_idx].append(
                (max(start - max_edits, 0), start + len(text) + max_edits)
            )

        matches = [[] for _ in normalized]
        for (row, item_idx), spans in candidate_spans.items():
            item_id, text, max_edits = self._items[item_idx]
            masks, full_mask = _build_position_masks(text), (1 << len(text)) - 1
            distance = min(
                min(
                    myers_distances(
                        (masks[c] for c in normalized[row][start:end]),
                        len(text),
                        full_mask,
                    )
                )
                for start, end in merge_spans(spans)
            )
            if distance <= max_edits:
                matches[row].append((item_id, distance))
        return pa.array(matches, _MATCHES_ARROW_TYPE)

    def _plausible_hits(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield the segment hits whose group passes the prefilter.

        Each hit is a tuple of (end offset in ``text``, item index, end offset in the item).
        """
        if not self._items:
            return
        char_classes = (
            np.frombuffer(text.encode("utf-32-le"), np.int32) % _NUM_CHAR_CLASSES
        ).astype(np.uint8)
        hits = np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int64)
        last_char_idx, segment_idx = hits.reshape(-1, 2).T
        offsets = lengths_to_offsets(
            self._use_bounds[segment_idx + 1] - self._use_bounds[segment_idx]
        )
        for batch_start in range(0, offsets[-1], _CHECK_BATCH_SIZE):
            check_idx = np.arange(
                batch_start, min(batch_start + _CHECK_BATCH_SIZE, offsets[-1])
            )
            hit_idx = np.searchsorted(offsets, check_idx, side="right") - 1
            posting_idx = (
                self._use_bounds[segment_idx[hit_idx]] + check_idx - offsets[hit_idx]
            )
            item_idx, segment_end, group, end_in_group, max_edits = self._uses[
                posting_idx
            ].T
            end, lengths = last_char_idx[hit_idx] + 1, self._group_lengths[group]
            start, row_offset = (
                end - end_in_group - max_edits,
                group * _NUM_CHAR_CLASSES,
            )
            columns = (
                self._group_bits.take(
                    row_offset + char_classes.take(start + step, mode="clip")
                )
                for step in range(int(lengths.max()) + 2 * max_edits.max())
            )
            full_mask = ~np.uint64(0) >> (_WORD_BITS - lengths)
            passed = (
                reduce(np.minimum, myers_distances(columns, lengths, full_mask))
                <= max_edits
            )
            yield from zip(
                end[passed].tolist(),
                item_idx[passed].tolist(),
                segment_end[passed].tolist(),
            )
