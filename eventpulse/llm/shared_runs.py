"""Find runs of words shared by multiple documents, using every k-mer in the corpus as a seed.

Consecutive k-mers that always co-occur are merged into one run, so a copied line or page is one row.
They are identified by an occurrence fingerprint, ``places``: the sum, over all occurrences, of
``hash(doc_id) * BASE ** position``. Shifting all occurrences by one word multiplies it by ``BASE``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpulse.llm.batches import (
    Batches,
    to_binary_array,
    mark_group_starts,
    iter_chunks,
    expand_lengths,
    flatten_bytes,
)
from eventpulse.llm.corpus import assign_block
from eventpulse.llm.hashing import BASE, Hasher, Words, mix64
from eventpulse.operators.joins import join_lookup, union_all
from eventpulse.session import materialize

# The k-mers are larger than the source text, so they are shuffled one slice at a time.
_NUM_SLICES = 3
_SEED_BATCH_SIZE = 1 << 19
_BUCKET_BYTES = 1 << 22
_PACKED_DTYPES = {
    "seed": np.uint64,
    "doc_id": np.int64,
    "position": np.int32,
    "others": np.uint64,
}


def iter_word_chunks(
    batches: Batches, hasher: Hasher
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Yield chunks of rows with the lower-cased words of their ``text``."""
    for chunk in iter_chunks(batches, "text"):
        yield chunk, hasher.words(pc.utf8_lower(chunk["text"]))


def find_shared_runs(
    texts: DataFrame, seed_words: int, max_gap: int, min_words: float
) -> DataFrame:
    """Return ``doc_id, run, start, end, stretch`` for each occurrence of a repeated run.

    A ``stretch`` groups runs that are at most ``max_gap`` words apart and is identified by its
    start position. Stretches shorter than ``min_words`` are dropped.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(total_bytes // _BUCKET_BYTES, 4 * num_partitions)
    seeds = union_all(
        materialize(
            _build_packed_seeds(texts, seed_words, slice_idx, num_buckets)
            .groupBy("bucket")
            .applyInArrow(
                _unpack_repeated_seeds,
                "doc_id long, position int, seed long, places long",
            )
        )
        for slice_idx in range(_NUM_SLICES)
    )
    resolved_seeds = seeds.filter(F.isnotnull("places"))
    joined_seeds = join_lookup(
        seeds.filter(F.isnull("places")).drop("places"),
        resolved_seeds.filter(F.isnotnull("seed")).select("seed", "places").distinct(),
        ["seed"],
    )

    def merge_seeds_into_runs(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("position", "ascending")])
        doc_id, position, fingerprints = (
            rows[c].to_numpy() for c in ("doc_id", "position", "places")
        )
        is_run_start = mark_group_starts(doc_id, position - np.arange(len(position)))
        shifted = (fingerprints[:-1].view(np.uint64) * BASE).view(np.int64)
        # A repeated word yields the same seed at consecutive positions, which is also a single run.
        is_run_start[1:] |= (fingerprints[1:] != shifted) & (
            fingerprints[1:] != fingerprints[:-1]
        )
        doc_id = doc_id[is_run_start]
        start = position[is_run_start]
        end = position[np.roll(is_run_start, -1)] + seed_words
        is_stretch_start = mark_group_starts(doc_id) | (
            start - np.roll(end, 1) > max_gap
        )
        stretch_idx = np.cumsum(is_stretch_start) - 1
        stretch_start = start[is_stretch_start][stretch_idx]
        stretch_end = end[np.roll(is_stretch_start, -1)][stretch_idx]
        runs = {
            "doc_id": doc_id,
            "run": fingerprints[is_run_start],
            "start": start,
            "end": end,
        }
        return pa.table({**runs, "stretch": stretch_start}).filter(
            stretch_end - stretch_start >= min_words
        )

    return (
        union_all([resolved_seeds, joined_seeds])
        .select(
            "doc_id",
            "position",
            "places",
            assign_block("doc_id", num_buckets).alias("bucket"),
        )
        .groupBy("bucket")
        .applyInArrow(
            merge_seeds_into_runs,
            "doc_id long, run long, start int, end int, stretch int",
        )
    )


def _build_packed_seeds(
    texts: DataFrame, seed_words: int, slice_idx: int, num_buckets: int
) -> DataFrame:
    def pack_seeds(batches: Batches) -> Batches:
        hasher, buffer, num_buffered = Hasher(), [], 0
        for chunk, words in iter_word_chunks(batches, hasher):
            text_idx, position = expand_lengths(
                np.maximum(words.counts - seed_words + 1, 0)
            )
            seed = hasher.grams(words.hashes, seed_words)[
                words.bounds[text_idx] + position
            ]
            selected = np.flatnonzero(seed % _NUM_SLICES == slice_idx)
            buffer.append(
                (
                    seed[selected],
                    chunk["doc_id"].to_numpy()[text_idx[selected]],
                    position[selected],
                )
            )
            if (num_buffered := num_buffered + len(selected)) >= _SEED_BATCH_SIZE:
                yield _pack_into_buckets(
                    *map(np.concatenate, zip(*buffer)), num_buckets
                )
                buffer, num_buffered = [], 0
        if num_buffered:
            yield _pack_into_buckets(*map(np.concatenate, zip(*buffer)), num_buckets)

    return texts.mapInArrow(
        pack_seeds, "bucket int" + "".join(f", {c} binary" for c in _PACKED_DTYPES)
    )


def _hash_positions(doc_id: np.ndarray, position: np.ndarray) -> np.ndarray:
    powers = np.cumprod(np.full(position.max(initial=0) + 1, BASE))
    return mix64(doc_id) * powers[position]


def _pack_into_buckets(
    seed: np.ndarray, doc_id: np.ndarray, position: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Pack seed occurrences into one row per bucket, pre-aggregating fingerprints map-side.

    One occurrence of each seed is bucketed by seed, with the fingerprint of the rest in ``others``.
    The rest are hashed into negative buckets by document, so frequent seeds don't cause skew.
    """
    order = np.argsort(seed)
    seed, doc_id, position = (
        seed[order],
        doc_id[order],
        position[order].astype(np.int32),
    )
    hashes = _hash_positions(doc_id, position)
    group_starts = np.flatnonzero(mark_group_starts(seed))
    partial_sums = np.zeros_like(hashes)
    partial_sums[group_starts] = (
        np.add.reduceat(hashes, group_starts) - hashes[group_starts]
    )
    bucket = ~(mix64(doc_id) % num_buckets).astype(np.int32)
    bucket[group_starts] = (seed[group_starts] >> 32) * num_buckets >> 32
    order = np.argsort(bucket, kind="stable")
    offsets = np.append(np.flatnonzero(mark_group_starts(bucket[order])), len(order))
    packed = [
        to_binary_array(column[order], offsets)
        for column in (seed, doc_id, position, partial_sums)
    ]
    return pa.record_batch(
        [bucket[order[offsets[:-1]]], *packed], names=["bucket", *_PACKED_DTYPES]
    )


def _unpack_repeated_seeds(rows: pa.Table) -> pa.Table:
    """Unpack a bucket's repeated seeds. ``seed`` is null unless still needed as a join key."""
    seed, doc_id, position, partial_sums = (
        np.frombuffer(flatten_bytes(rows[name].combine_chunks())[0], dtype)
        for name, dtype in _PACKED_DTYPES.items()
    )
    if rows["bucket"][0].as_py() < 0:
        fingerprints = pa.nulls(len(seed), pa.int64())
        null_mask = None
    else:
        order = np.argsort(seed)
        is_group_start = mark_group_starts(seed[order])
        order = order[
            ~(is_group_start & np.roll(is_group_start, -1)) | (partial_sums[order] != 0)
        ]
        seed = seed[order]
        doc_id = doc_id[order]
        position = position[order]
        partial_sums = partial_sums[order]
        is_group_start = mark_group_starts(seed)
        null_mask = partial_sums == 0
        sums = np.add.reduceat(
            _hash_positions(doc_id, position) + partial_sums,
            np.flatnonzero(is_group_start),
        )
        fingerprints = sums.view(np.int64)[np.cumsum(is_group_start) - 1]
    seed = pa.array(seed.view(np.int64), mask=null_mask)
    return pa.table(
        {"doc_id": doc_id, "position": position, "seed": seed, "places": fingerprints}
    )
