"""Remove long duplicate byte substrings from a corpus using run-length indexes.

A corpus is too large to index in one task, so it is sharded to co-locate identical substrings:

1. Each sliding window of the minimum length has an anchor (minimizer): its half-length substring
   with the smallest hash. Equal windows have equal anchors, so a window with a unique anchor
   cannot be a duplicate.
2. The remaining windows are routed to the shard of one block containing their anchor. Copies of a
   passage select the same block, so they are shuffled as long pieces and form a highly repetitive
   shard.
3. Hot anchors, which occur too often for one shard, are resharded by the hash of the whole window.
   Their pieces are then substrings of the target block, which bounds the number of distinct pieces.
4. Each shard is indexed, and positions whose matching statistic reaches the minimum are marked.

Hashes are used only for routing. Duplicates are confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventpulse.llm.batches import (
    CHUNK_BYTES,
    Batches,
    mark_group_starts,
    iter_chunks,
    expand_lengths,
    flatten_bytes,
    flatten_fields,
    merge_spans,
    split_around_spans,
)
from eventpulse.llm.corpus import deduplicate_by_key
from eventpulse.llm.hashing import Hasher, sliding_extreme
from eventpulse.llm.run_index import RunIndex, concatenate_texts
from eventpulse.operators.joins import join_lookup
from eventpulse.session import materialize

# Maximum windows per piece, for regular pieces and for hot-anchor pieces that get resharded.
BLOCK_WINDOWS = 4096
HOT_ANCHOR_WINDOWS = 128

_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_exact_repeats(
    docs: DataFrame, min_bytes: int = 200, shard_occurrences: int = 256
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Reads ``doc_id`` and ``text`` (as UTF-8). All occurrences are removed, including overlapping
    ones and those within a single document; matches never cross document boundaries. Anchors that
    occur more than ``shard_occurrences`` times are spread over several shards, which does not
    affect the result.

    Returns one row per document with ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed byte
    ranges) and ``kept``, which is binary because a removal may split a character. Null text is
    treated as empty. Rows are deduplicated by ``doc_id``, keeping the greatest text, and rows with
    a null ``doc_id`` are dropped.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data")
    texts = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long").alias("id"), data), "id"
    )
    spans = materialize(_find_repeated_spans(texts, min_bytes, shard_occurrences))
    schema = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    return texts.join(spans, "id", "left").mapInArrow(_remove_spans, schema)


def _find_repeated_spans(
    texts: DataFrame, window_bytes: int, shard_occurrences: int
) -> DataFrame:
    """Return ``id`` and the possibly overlapping ``spans`` for each text that contains repeats."""
    texts_with_copies = texts.withColumn("copies", F.lit(1).cast("long"))
    pieces = _shard_windows(
        texts_with_copies, window_bytes, (window_bytes + 1) // 2, shard_occurrences
    )
    regular_pieces = pieces.filter(~F.col("crowded"))
    hot_pieces = pieces.filter("crowded")
    distinct_hot_pieces = hot_pieces.groupBy(F.col("piece").alias("id"), "data").agg(
        F.count("*").alias("copies")
    )
    resharded = _shard_windows(distinct_hot_pieces, window_bytes, window_bytes, None)

    marks = materialize(
        _find_repeated_ranges(
            regular_pieces.drop("id").unionByName(resharded.drop("id")), window_bytes
        )
    )
    hot_marks = materialize(
        _merge_adjacent_ranges(
            _locate(marks, resharded).withColumnRenamed("id", "piece")
        )
    )
    spans = _locate(marks, regular_pieces).unionByName(_locate(hot_marks, hot_pieces))
    return spans.groupBy("id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )


def _locate(marks: DataFrame, pieces: DataFrame) -> DataFrame:
    """Map ranges within distinct pieces to source offsets for every occurrence of each piece."""
    source_bounds = [
        (F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "end")
    ]
    return pieces.join(marks, "piece").select("id", *source_bounds)


def _merge_adjacent_ranges(marks: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges per piece to limit fan-out when joining its copies."""
    window_spec = Window.partitionBy("piece").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        marks.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy("piece", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def _shard_windows(
    texts: DataFrame, window_bytes: int, anchor_bytes: int, max_occurrences: int | None
) -> DataFrame:
    """Extract candidate windows from ``id, data, copies`` as pieces, each assigned to one shard.

    Pieces whose anchor occurs more than ``max_occurrences`` times are flagged as ``crowded``.
    """
    id_type = texts.schema["id"].dataType.simpleString()

    def extract_anchor_runs(batches: Batches) -> Batches:
        hasher = Hasher()
        for chunk in iter_chunks(batches, "data"):
            yield _find_anchor_runs(chunk, hasher, window_bytes, anchor_bytes)

    def extract_pieces(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, "data"):
            yield _build_pieces(chunk, window_bytes)

    runs = materialize(
        texts.mapInArrow(
            extract_anchor_runs,
            f"id {id_type}, anchor long, start int, size int, seen long",
        )
    )
    block_id = F.shiftright(F.xxhash64("id"), 1) + F.floor(
        F.col("start") / BLOCK_WINDOWS
    )
    is_hot = F.lit(False) if max_occurrences is None else F.count("*") > max_occurrences
    anchor_shards = (
        runs.groupBy("anchor")
        .agg(
            F.min(block_id).alias("shard"),
            is_hot.alias("crowded"),
            F.sum("seen").alias("total"),
        )
        .filter(F.col("total") > 1)
    )
    route = F.struct("start", "size", "shard", "crowded")
    sorted_routes = F.sort_array(F.collect_list(route)).alias("routes")
    routes = materialize(
        join_lookup(runs, anchor_shards, ["anchor"]).groupBy("id").agg(sorted_routes)
    )
    schema = f"id {id_type}, offset long, shard long, crowded boolean, copies long, data binary"
    pieces = texts.join(routes, "id").mapInArrow(extract_pieces, schema)
    return materialize(pieces.withColumn("piece", F.unhex(F.sha2("data", 256))))


def _find_anchor_runs(
    chunk: pa.RecordBatch, hasher: Hasher, window_bytes: int, anchor_bytes: int
):
    """Return one row per run of consecutive windows with the same anchor and block."""
    data, offsets = flatten_bytes(chunk["data"])
    ngram_hashes = hasher.grams(data, anchor_bytes)
    ngrams_per_window = window_bytes - anchor_bytes + 1
    anchors = sliding_extreme(np.minimum, ngram_hashes, ngrams_per_window)
    window_counts = np.maximum(np.diff(offsets) - window_bytes + 1, 0)

    is_run_start = mark_group_starts(anchors)
    text_idx, block_idx = expand_lengths(-(-window_counts // BLOCK_WINDOWS))
    is_run_start[offsets[text_idx] + block_idx * BLOCK_WINDOWS] = True
    starts = np.flatnonzero(is_run_start)
    text_idx = np.searchsorted(offsets, starts, side="right") - 1
    sizes = (
        np.minimum(
            np.append(starts[1:], len(anchors)),
            (offsets[:-1] + window_counts)[text_idx],
        )
        - starts
    )
    starts = starts[sizes > 0]
    text_idx = text_idx[sizes > 0]
    sizes = sizes[sizes > 0]

    # Two windows in the same run can be equal only if the anchor recurs later in the run.
    recurrences = np.flatnonzero(
        (ngram_hashes[ngrams_per_window - 1 :] == anchors) & ~is_run_start
    )
    has_recurrence = np.searchsorted(recurrences, starts + sizes) > np.searchsorted(
        recurrences, starts
    )
    return pa.record_batch(
        {
            "id": chunk["id"].take(text_idx),
            "anchor": anchors[starts].view(np.int64),
            "start": (starts - offsets[text_idx]).astype(np.int32),
            "size": sizes.astype(np.int32),
            "seen": chunk["copies"].to_numpy()[text_idx] + has_recurrence,
        }
    )


def _build_pieces(chunk: pa.RecordBatch, window_bytes: int) -> pa.RecordBatch:
    """Merge adjacent same-shard runs into pieces, keeping hot ones short so they deduplicate."""
    (starts, sizes, shards, is_hot), route_offsets = flatten_fields(chunk["routes"])
    text_idx = expand_lengths(np.diff(route_offsets))[0]
    ends = starts + sizes
    is_group_start = (
        mark_group_starts(text_idx, shards, is_hot, starts // BLOCK_WINDOWS) | is_hot
    )
    is_group_start[1:] |= starts[1:] != ends[:-1]
    group_starts = np.flatnonzero(is_group_start)
    ends = np.maximum.reduceat(ends, group_starts)

    max_windows = np.where(is_hot[group_starts], HOT_ANCHOR_WINDOWS, BLOCK_WINDOWS)
    group_idx, piece_idx = expand_lengths(
        -(-(ends - starts[group_starts]) // max_windows)
    )
    run_idx = group_starts[group_idx]
    offsets = starts[run_idx] + piece_idx * max_windows[group_idx]
    stops = (
        np.minimum(offsets + max_windows[group_idx], ends[group_idx]) + window_bytes - 1
    )
    data = chunk["data"].to_pylist()
    piece_data = [
        data[row][start:stop]
        for row, start, stop in zip(text_idx[run_idx], offsets, stops)
    ]
    return pa.record_batch(
        {
            "id": chunk["id"].take(text_idx[run_idx]),
            "offset": offsets,
            "shard": shards[run_idx],
            "crowded": is_hot[run_idx],
            "copies": chunk["copies"].take(text_idx[run_idx]),
            "data": pa.array(piece_data, pa.binary()),
        }
    )


def _find_repeated_ranges(pieces: DataFrame, window_bytes: int) -> DataFrame:
    """Index the shards and return the repeated byte ranges of each distinct piece."""

    def mark_long_matches(batches: Batches) -> Batches:
        for rows in _batch_shards(batches):
            yield _find_long_matches(rows, window_bytes)

    return (
        pieces.groupBy("shard", "piece", "data")
        .agg(F.sum("copies").alias("copies"))
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(mark_long_matches, "piece binary, start long, end long")
    )


def _batch_shards(batches: Batches) -> Iterator[list[dict]]:
    """Batch small shards to amortize indexing cost; matches across shards are still valid."""
    buffered_rows, buffered_bytes = [], 0
    rows = (row for chunk in iter_chunks(batches, "data") for row in chunk.to_pylist())
    for _, shard_rows in groupby(rows, itemgetter("shard")):
        for row in shard_rows:
            buffered_rows.append(row)
            buffered_bytes += len(row["data"])
        if buffered_bytes >= CHUNK_BYTES // 4:
            yield buffered_rows
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield buffered_rows


def _find_long_matches(rows: list[dict], window_bytes: int) -> pa.RecordBatch:
    # Index duplicated pieces twice; further copies would not add any matches.
    duplicate_rows = [row for row in rows if row["copies"] > 1]
    text, offsets = concatenate_texts([row["data"] for row in rows + duplicate_rows])
    is_repeated = (
        RunIndex.build(text).matching_statistics(text)[: offsets[len(rows)]]
        >= window_bytes
    )
    transitions = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
    starts = transitions[::2]
    ends = transitions[1::2] + window_bytes - 1
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    pieces = pa.array([rows[row_idx]["piece"] for row_idx in row_indices], pa.binary())
    return pa.record_batch(
        {
            "piece": pieces,
            "start": starts - offsets[row_indices],
            "end": ends - offsets[row_indices],
        }
    )


def _remove_spans(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, "data"):
        texts = chunk["data"].to_pylist()
        spans = [
            merge_spans((span["start"], span["end"]) for span in doc_spans or ())
            for doc_spans in chunk["spans"].to_pylist()
        ]
        cleaned_texts = [
            b"".join(split_around_spans(text, doc_spans))
            for text, doc_spans in zip(texts, spans)
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(spans, _SPANS_ARROW_TYPE),
                "kept": pa.array(cleaned_texts, pa.binary()),
            }
        )
