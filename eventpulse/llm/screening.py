"""Join run pairs to the earlier documents containing them, pruning sources that add no passage.

Two lines of boilerplate, or a single repeated word, form a pair that can occur in any number of
documents. Joining on such a hot key would produce a row, and then a copy of the source, for every
two of those documents. Instead, the regions around a hot pair are cogrouped into tiles of bounded
size. Within a tile, each document is aligned with the sources that contain enough of its words,
earliest first, until the pair is covered. Only sources that add coverage are emitted.

The first pass screens only a pair's earliest sources, which resolves a group of duplicates in
linear time. A second pass screens any regions still uncovered against the remaining sources.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from eventpulse.llm.batches import Batches, expand_lengths, flatten_bytes, merge_spans
from eventpulse.llm.chaining import PassageRules, update_coverage
from eventpulse.llm.corpus import (
    assign_block,
    explode_blocks,
    salted_join,
    bloom_filter_rows,
)
from eventpulse.llm.hashing import Hasher
from eventpulse.llm.shared_runs import iter_word_chunks
from eventpulse.operators.joins import join_lookup
from eventpulse.session import materialize

# Maximum join fan-out (output rows per input row) for a pair to be joined directly.
_MAX_DIRECT_JOIN_ROWS = 2
_EARLY_SOURCE_LIMIT = 64
_SOURCE_BATCH_SIZE = 64
_TILE_WORDS = 1 << 19
# Longer regions are split into parts, each with this many words of context around its pair.
_REGION_WORDS = 1024
_REGION_BATCH_SIZE = 256

_REGION_SCHEMA = pa.schema(
    {
        "pair": pa.int64(),
        "doc_id": pa.int64(),
        "words": pa.binary(),
        "is_open": pa.binary(),
    }
)
_SCREENED_SCHEMA = pa.schema(
    [*_REGION_SCHEMA, ("sources", pa.list_(pa.int64())), ("last_tried", pa.int64())]
)


def find_candidate_matches(
    texts: DataFrame,
    pairs: DataFrame,
    sources: DataFrame,
    known_passages: DataFrame,
    rules: PassageRules,
) -> DataFrame:
    """Join ``pair, doc_id, start, end`` to earlier ``sources`` (``pair, source_id, low, high``).

    All rows for a document and a source are kept if they share a passage containing a word in these
    ranges that is covered neither by ``known_passages`` for ``doc_id`` nor by an earlier source.
    Otherwise their rows may be pruned.
    """
    pairs = pairs.select("pair", "doc_id", "start", "end")
    target_count = F.col("wanting")
    source_count = F.col("holding")
    has_high_fanout = target_count * source_count > _MAX_DIRECT_JOIN_ROWS * (
        target_count + source_count
    )
    hot_pairs = materialize(
        pairs.groupBy("pair")
        .agg(F.count("*").alias("wanting"), F.max("doc_id").alias("last"))
        .join(sources.groupBy("pair").agg(F.count("*").alias("holding")), "pair")
        .where(has_high_fanout | (source_count > _EARLY_SOURCE_LIMIT))
        .select(
            "pair", "last", F.ceil(target_count / _EARLY_SOURCE_LIMIT).alias("rows")
        )
    )
    rare_pairs = join_lookup(pairs, hot_pairs, ["pair"], "left_anti")
    direct_matches = salted_join(
        rare_pairs, sources, ["pair"], "doc_id", share=16
    ).where("source_id < doc_id")
    if hot_pairs.isEmpty():
        return direct_matches

    direct_matches = materialize(direct_matches)
    pairs = materialize(join_lookup(pairs, hot_pairs, ["pair"], "left_semi"))
    sources = materialize(
        join_lookup(sources, hot_pairs, ["pair"])
        .where("source_id < last")
        .select("pair", "source_id", "low", "high")
    )
    targets = _build_regions(texts, pairs, rules.reach, known_passages)
    contributing = _find_contributing_sources(
        texts, targets, sources.toDF(*pairs.columns), hot_pairs, rules
    )
    doc_sources = materialize(
        contributing.union(direct_matches.select("doc_id", "source_id")).distinct()
    )
    return direct_matches.unionByName(
        doc_sources.join(pairs, "doc_id").join(sources, ["pair", "source_id"])
    )


def _find_contributing_sources(
    texts: DataFrame,
    targets: DataFrame,
    source_ranges: DataFrame,
    hot_pairs: DataFrame,
    rules: PassageRules,
) -> DataFrame:
    """Return each ``doc_id, source_id`` where the source adds coverage to a target region."""

    def count_blocks(word_count: Column) -> Column:
        return F.ceil(F.sum(word_count) / _TILE_WORDS)

    rank = F.dense_rank().over(Window.partitionBy("pair").orderBy("doc_id"))
    early_sources = materialize(
        source_ranges.withColumn("rank", rank).where(
            F.col("rank") <= _EARLY_SOURCE_LIMIT
        )
    )
    grid = hot_pairs.withColumn("columns", F.lit(1))
    screened = materialize(
        _screen_in_tiles(
            targets, _build_regions(texts, early_sources, rules.reach), grid, rules
        )
    )

    unresolved = screened.where(F.isnotnull("words"))
    pending_pairs = unresolved.groupBy("pair", "last_tried").agg(
        count_blocks(F.length("is_open")).alias("rows")
    )
    late_sources = materialize(
        join_lookup(source_ranges, pending_pairs, ["pair"]).where("doc_id > last_tried")
    )
    if not late_sources.isEmpty():
        num_columns = count_blocks(F.col("end") - F.col("start") + _REGION_WORDS).alias(
            "columns"
        )
        grid = materialize(late_sources.groupBy("pair", "rows").agg(num_columns))
        screened = screened.union(
            _screen_in_tiles(
                unresolved,
                _build_regions(texts, late_sources, rules.reach),
                grid,
                rules,
            )
        )
    return screened.select("doc_id", F.explode("sources").alias("source_id"))


def _screen_in_tiles(
    targets: DataFrame, sources: DataFrame, grid: DataFrame, rules: PassageRules
) -> DataFrame:
    """Screen each pair's target regions against its sources, in ``rows`` by ``columns`` tiles."""
    num_rows = F.col("rows")
    num_columns = F.col("columns")
    tile_keys = ["pair", "row", "column"]
    targets, sources = join_lookup(targets, grid, ["pair"]), join_lookup(
        sources, grid, ["pair"]
    )
    targets = targets.withColumns(
        {"row": assign_block("doc_id", num_rows), "column": explode_blocks(num_columns)}
    )
    sources = sources.withColumns(
        {"row": explode_blocks(num_rows), "column": assign_block("doc_id", num_columns)}
    )

    def screen_tile(targets: pa.Table, sources: pa.Table) -> pa.Table:
        screened = (
            _screen_sources(targets, sources, rules)
            if len(targets) and len(sources)
            else ()
        )
        return pa.Table.from_pylist(list(screened), _SCREENED_SCHEMA)

    # Repeated words compress so well that Spark would otherwise coalesce their tiles into one task.
    num_partitions = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    targets = targets.select(*tile_keys, "doc_id", "words", "is_open").repartition(
        num_partitions, *tile_keys
    )
    sources = sources.select(*tile_keys, "doc_id", "words").repartition(
        num_partitions, *tile_keys
    )
    tiles = targets.groupBy(*tile_keys).cogroup(sources.groupBy(*tile_keys))
    return tiles.applyInArrow(screen_tile, from_arrow_schema(_SCREENED_SCHEMA))


def _build_regions(
    texts: DataFrame,
    ranges: DataFrame,
    margin: int,
    known_passages: DataFrame | None = None,
) -> DataFrame:
    """Return the word hashes around each pair, flagging its words outside ``known_passages``."""

    def extract_regions(batches: Batches) -> Batches:
        for chunk, words in iter_word_chunks(batches, Hasher()):
            hashes = np.split(words.hashes.astype(np.uint32), words.bounds[1:-1])
            rows = zip(chunk.drop_columns("text").to_pylist(), hashes)
            regions = (
                region
                for row, doc_hashes in rows
                for region in _extract_doc_regions(row, doc_hashes, margin)
            )
            for region_batch in batched(regions, _REGION_BATCH_SIZE):
                yield pa.RecordBatch.from_pylist(region_batch, _REGION_SCHEMA)

    ranges_agg = F.collect_list(F.struct("pair", "start", "end")).alias("ranges")
    docs = bloom_filter_rows(texts, ranges, "doc_id").join(
        ranges.groupBy("doc_id").agg(ranges_agg), "doc_id"
    )
    if known_passages is not None:
        docs = docs.join(known_passages, "doc_id", "left")
    return docs.mapInArrow(extract_regions, from_arrow_schema(_REGION_SCHEMA))


def _extract_doc_regions(row: dict, words: np.ndarray, margin: int) -> Iterator[dict]:
    """Yield a document's regions, extending each across any pairs whose margins touch."""
    is_uncovered = np.ones(len(words), bool)
    for passage in row.get("passages") or ():
        is_uncovered[passage["start"] : passage["end"]] = False
    spans = merge_spans(
        (max(r["start"] - margin, 0), r["end"] + margin) for r in row["ranges"]
    )
    span_ends = [end for _, end in spans]
    context_words = max(_REGION_WORDS // 2, margin)
    ranges_by_pair = defaultdict(list)
    for pair, start, end in map(dict.values, row["ranges"]):
        low, high = spans[bisect_right(span_ends, start)]
        if high - low > _REGION_WORDS:
            low = max(low, start - context_words)
            high = min(high, end + context_words)
        ranges_by_pair[pair].append((low, high, start, end))
    for pair, ranges in ranges_by_pair.items():
        for low, high in merge_spans(span[:2] for span in ranges):
            uncovered_mask = np.zeros(len(words[low:high]), bool)
            for _, _, start, end in ranges:
                if low <= start < high:
                    uncovered_mask[start - low : end - low] = is_uncovered[start:end]
            payload = words[low:high].tobytes(), uncovered_mask.tobytes()
            yield dict(zip(_REGION_SCHEMA.names, (pair, row["doc_id"], *payload)))


def _screen_sources(
    targets: pa.Table, sources: pa.Table, rules: PassageRules
) -> Iterator[dict]:
    """Yield each target region with the ``sources`` that add to its coverage.

    A region keeps its ``words`` only if later sources could still add coverage.
    """
    sources = sources.sort_by([("doc_id", "ascending"), ("words", "ascending")])
    source_ids = sources["doc_id"].to_numpy()
    data, offsets = flatten_bytes(sources["words"].combine_chunks())
    source_words = np.frombuffer(data, np.uint32)
    offsets = offsets // 4
    vocabulary, bitmaps = _build_inverted_index(source_words, offsets)
    for row in targets.select(_REGION_SCHEMA.names).to_pylist():
        hashes = np.frombuffer(row["words"], np.uint32)
        covered = ~np.frombuffer(row["is_open"], bool)
        vocab_idx = np.searchsorted(vocabulary, hashes)
        vocab_idx[vocabulary[vocab_idx] != hashes] = -1
        num_earlier = np.searchsorted(source_ids, row["doc_id"])
        words, contributing_ids = hashes.tolist(), []
        for i in _iter_candidate_sources(
            bitmaps[vocab_idx], num_earlier, covered, rules
        ):
            if update_coverage(
                words,
                source_words[offsets[i] : offsets[i + 1]].tolist(),
                covered,
                rules,
            ):
                contributing_ids.append(source_ids[i])
                if covered.all():
                    break
        is_unresolved = num_earlier == len(source_ids) and not covered.all()
        updates = (
            {"is_open": (~covered).tobytes()}
            if is_unresolved
            else {"words": None, "is_open": None}
        )
        yield {
            **row,
            **updates,
            "sources": contributing_ids,
            "last_tried": source_ids[-1],
        }


def _build_inverted_index(
    words: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted vocabulary and, for each word, a bitmap of the regions containing it.

    The last entry is an out-of-vocabulary sentinel with an empty bitmap.
    """
    vocabulary, vocab_idx = np.unique(words, return_inverse=True)
    region_idx = expand_lengths(np.diff(offsets))[0]
    bitmaps = np.zeros((len(vocabulary) + 1, len(offsets) // 8 + 1), np.uint8)
    np.bitwise_or.at(
        bitmaps, (vocab_idx, region_idx // 8), (128 >> region_idx % 8).astype(np.uint8)
    )
    return np.append(vocabulary.astype(np.int64), 1 << 32), bitmaps


def _iter_candidate_sources(
    bitmaps: np.ndarray, num_sources: int, covered: np.ndarray, rules: PassageRules
) -> Iterator[int]:
    """Yield the indices of sources, among the first ``num_sources``, that may add coverage.

    ``covered`` is re-read for each batch, so the caller's in-place updates prune later batches.
    """
    for start in range(0, num_sources, _SOURCE_BATCH_SIZE):
        bits = bitmaps[:, start // 8 : (start + _SOURCE_BATCH_SIZE) // 8]
        has_word = np.unpackbits(bits, axis=1)[:, : num_sources - start].astype(bool)
        yield from start + np.flatnonzero(
            _has_enough_overlap(has_word, ~covered, rules)
        )


def _has_enough_overlap(
    has_word: np.ndarray, is_uncovered: np.ndarray, rules: PassageRules
) -> np.ndarray:
    """Return a mask of the sources that could match a passage containing an uncovered word.

    ``has_word`` has a row per target word and a column per source. A source must contain the
    passage's first and last words, and at least ``rules.min_identity`` of its words overall.
    """
    positions = np.arange(len(has_word))
    prefix_scores = np.zeros((len(has_word) + 1, has_word.shape[1]))
    prefix_scores[1:] = np.cumsum(has_word, axis=0, dtype=np.int32)
    prefix_scores[1:] -= (rules.min_identity * (positions + 1))[:, None]
    last_uncovered = np.maximum.accumulate(np.where(is_uncovered, positions, -1))
    last_start = np.minimum(positions + 1 - rules.min_words, last_uncovered)
    first_end = np.searchsorted(last_start, 0)
    min_prefix = np.minimum.accumulate(np.where(has_word, prefix_scores[:-1], np.inf))[
        last_start[first_end:]
    ]
    return (
        has_word[first_end:] & (prefix_scores[first_end + 1 :] >= min_prefix - 1e-3)
    ).any(axis=0)
