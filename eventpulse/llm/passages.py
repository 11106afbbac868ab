"""Remove passages that are exact or near duplicates of passages in an earlier document.

1. Every word k-mer is a seed, and seeds that always co-occur are merged into one run.
2. Each run is joined to its first occurrence, which keeps the join linear even for frequent runs.
3. Only the source blocks around each match are shuffled to the target document, where the seeds of
   both documents are matched, chained and aligned.
4. This misses passages whose runs first occur in other documents, such as a mix of common lines.
   Such a passage starts and ends with a seed, so it shares with its source two runs that span a
   passage. These pairs are checked against the first document containing them, then against all
   earlier ones if still uncovered. When many documents share a pair, a tiled screening pass
   filters out those that add no new passage.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from eventpulse.llm.batches import (
    Batches,
    to_binary_array,
    iter_chunks,
    expand_lengths,
    flatten_fields,
    merge_spans,
    split_around_spans,
)
from eventpulse.llm.chaining import PassageRules, find_new_alignments
from eventpulse.llm.corpus import (
    bloom_semi_join,
    deduplicate_by_key,
    salted_join,
    bloom_filter_rows,
    select_texts,
)
from eventpulse.llm.hashing import Hasher, mix64
from eventpulse.llm.screening import find_candidate_matches
from eventpulse.llm.shared_runs import find_shared_runs, iter_word_chunks
from eventpulse.operators.joins import join_lookup
from eventpulse.session import materialize

_BLOCK_WORDS = 256
_RUN_BATCH_SIZE = 2048
_WORD_PATTERN = re.compile(r"[^\x00-\x20]+")

_INT, _LONG = pa.int32(), pa.int64()
_PASSAGE_ARROW_TYPE = pa.struct(
    {
        "start": _INT,
        "end": _INT,
        "source_id": _LONG,
        "source_start": _INT,
        "source_end": _INT,
        "edits": _INT,
    }
)
_ALIGNED_SCHEMA = pa.schema({"doc_id": _LONG, "passage": _PASSAGE_ARROW_TYPE})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": _LONG,
        "text": pa.string(),
        "removed_words": _LONG,
        "passages": pa.list_(_PASSAGE_ARROW_TYPE),
    }
)


def remove_shared_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller ``doc_id``.

    Reads ``doc_id`` and ``text`` and compares lowercased words. Repeats within a document are
    ignored. Returns one row per document with ``doc_id``, the remaining ``text``, ``removed_words``
    and ``passages``. Each passage has its word ranges in this document and in ``source_id``, and
    the number of word ``edits`` between them.

    Null text is treated as empty. Rows are deduplicated by ``doc_id``, keeping the maximum text,
    and rows with a null ``doc_id`` are dropped.
    """
    texts = deduplicate_by_key(select_texts(docs), "doc_id")
    runs = materialize(
        find_shared_runs(texts, rules.seed_words, rules.max_gap, rules.min_source_words)
    )
    repeated_runs = materialize(_match_first_occurrences(runs))
    passages = texts.sparkSession.createDataFrame(_ALIGNED_SCHEMA.empty_table())
    passages = _align_matches(
        texts, _find_first_source_ranges(repeated_runs, rules), passages, rules
    )

    pairs = materialize(_find_uncovered_pairs(repeated_runs, passages, rules))
    pair_sources = materialize(_find_pair_sources(pairs, runs, rules))
    first_sources = _least(pair_sources, ["pair"], "source_id", "low", "high")
    matches = materialize(
        join_lookup(pairs, first_sources, ["pair"]).where("source_id < doc_id")
    )
    passages = _align_matches(texts, matches, passages, rules)

    pairs = materialize(
        _find_uncovered_pairs(
            bloom_semi_join(repeated_runs, matches, "doc_id"), passages, rules
        )
    )
    candidates = find_candidate_matches(
        texts, pairs, pair_sources, _group_passages_by_doc(passages), rules
    )
    passages = _align_matches(texts, candidates, passages, rules)

    def strip_passages(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, "text"):
            rows = [_remove_passages(row) for row in chunk.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, _RESULT_SCHEMA)

    doc_passages = materialize(_group_passages_by_doc(passages))
    schema = from_arrow_schema(_RESULT_SCHEMA)
    candidate_docs = bloom_filter_rows(texts, doc_passages, "doc_id").join(
        doc_passages, "doc_id", "left"
    )
    unchanged_docs = bloom_filter_rows(
        texts, doc_passages, "doc_id", "left_anti"
    ).withColumns(
        {
            "removed_words": F.lit(0),
            "passages": F.array().cast(schema["passages"].dataType),
        }
    )
    return candidate_docs.mapInArrow(strip_passages, schema).unionByName(unchanged_docs)


def _least(df: DataFrame, keys: list[str], *fields: str) -> DataFrame:
    min_struct = F.min(F.struct(*fields)).alias("least")
    return df.groupBy(*keys).agg(min_struct).select(*keys, "least.*")


def _group_passages_by_doc(passages: DataFrame) -> DataFrame:
    return passages.groupBy("doc_id").agg(F.collect_list("passage").alias("passages"))


def _span_aggregates(start: str, end: str) -> list[Column]:
    return [F.min(start).alias(start), F.max(end).alias(end)]


def _match_first_occurrences(runs: DataFrame) -> DataFrame:
    """Return runs that appear in an earlier document, joined to their first occurrence."""
    occurrence = F.struct(
        F.col("doc_id").alias("source_id"), F.col("start").alias("low")
    )
    first_occurrences = runs.groupBy("run").agg(F.min(occurrence).alias("place"))
    matched = join_lookup(runs, first_occurrences.select("run", "place.*"), ["run"])
    return matched.where("source_id < doc_id").withColumn(
        "high", F.expr("low + end - start")
    )


def _find_first_source_ranges(
    repeated_runs: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return ranges of at least ``min_words`` whose runs all first occur in the same source."""
    return (
        repeated_runs.groupBy("doc_id", "stretch", "source_id")
        .agg(*_span_aggregates("start", "end"), *_span_aggregates("low", "high"))
        .where(F.col("end") - F.col("start") >= rules.min_words)
    )


def _find_uncovered_pairs(
    repeated_runs: DataFrame, passages: DataFrame, rules: PassageRules
) -> DataFrame:
    """Find run pairs within ``reach`` that span at least ``min_words`` and an uncovered run.

    A long run can pair with itself. Pairs fully covered by the union of ``passages`` are excluded.
    """

    def pair_runs(batches: Batches) -> Batches:
        for batch in batches:
            (start, end, run), bounds = flatten_fields(batch["runs"])
            (passage_start, passage_end, *_), passage_bounds = flatten_fields(
                batch["passages"]
            )
            doc_idx = expand_lengths(np.diff(bounds))[0]
            passage_doc_idx = expand_lengths(np.diff(passage_bounds))[0]
            # Offset all documents onto one axis, far enough apart that no pair spans two of them.
            left = (doc_idx << 32) + start
            right = (doc_idx << 32) + end
            passage_left = (passage_doc_idx << 32) + passage_start
            covered_end = np.maximum.accumulate(
                np.append(0, (passage_doc_idx << 32) + passage_end)
            )
            num_started = np.searchsorted(passage_left, left, "right")
            is_uncovered = covered_end[num_started] < right
            next_uncovered = covered_end[
                _next_marked_index(np.append(passage_left > covered_end[:-1], True))
            ][num_started]
            min_end = np.maximum(left + rules.min_words, next_uncovered + 1)
            is_last = np.append(left[1:] - right[:-1] > rules.max_gap, True)
            min_partner = np.maximum(
                np.searchsorted(right, min_end), _next_marked_index(is_uncovered)
            )
            stop = np.minimum(
                np.searchsorted(left, right + rules.reach),
                _next_marked_index(is_last) + 1,
            )
            counts = np.maximum(stop - min_partner, 0)
            for offset in range(0, len(counts), _RUN_BATCH_SIZE):
                first_idx, step = expand_lengths(
                    counts[offset : offset + _RUN_BATCH_SIZE]
                )
                first_idx += offset
                second_idx = min_partner[first_idx] + step
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(doc_idx[first_idx]),
                        "start": start[first_idx],
                        "end": end[second_idx],
                        "first": run[first_idx],
                        "second": run[second_idx],
                        "pair": _pair_key(run[first_idx], run[second_idx]),
                    }
                )

    sorted_runs = F.sort_array(F.collect_list(F.struct("start", "end", "run")))
    block = F.floor(F.col("start") / _BLOCK_WORDS).alias("block")
    schema = "doc_id long, start int, end int, first long, second long, pair long"
    return (
        repeated_runs.groupBy("doc_id")
        .agg(sorted_runs.alias("runs"))
        .join(
            _group_passages_by_doc(passages).withColumn(
                "passages", F.sort_array("passages")
            ),
            "doc_id",
            "left",
        )
        .mapInArrow(pair_runs, schema)
        .groupBy("doc_id", "first", "second", "pair", block)
        .agg(*_span_aggregates("start", "end"))
        .drop("block")
    )


def _pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(mix64(first), second).view(np.int64)


def _next_marked_index(mask: np.ndarray) -> np.ndarray:
    """Return the first true index at or after each position, or ``len(mask)`` if there is none."""
    indices = np.where(mask, np.arange(len(mask)), len(mask))
    return np.minimum.accumulate(indices[::-1])[::-1]


def _find_pair_sources(
    pairs: DataFrame, runs: DataFrame, rules: PassageRules
) -> DataFrame:
    """Find each range ``low, high`` in a ``source_id`` that contains both runs of a pair in order.

    Runs are paired per document and within ``reach``, so the cost per occurrence does not depend
    on how frequent a run is.
    """

    def pair_source_runs(batches: Batches) -> Batches:
        for batch in batches:
            (start, end, run), bounds = flatten_fields(batch["runs"])
            doc_idx = expand_lengths(np.diff(bounds))[0]
            left = (doc_idx << 32) + start
            right = (doc_idx << 32) + end
            stop = np.searchsorted(left, right + rules.reach + rules.max_gap)
            counts = stop - np.arange(len(stop))
            for offset in range(0, len(counts), _RUN_BATCH_SIZE):
                first_idx, step = expand_lengths(
                    counts[offset : offset + _RUN_BATCH_SIZE]
                )
                first_idx, second_idx = first_idx + offset, first_idx + offset + step
                # Emit overlapping runs in both orders.
                overlaps = (step > 0) & (start[second_idx] < end[first_idx])
                first_idx, second_idx = np.append(
                    first_idx, second_idx[overlaps]
                ), np.append(second_idx, first_idx[overlaps])
                low = np.minimum(start[first_idx], start[second_idx])
                high = np.maximum(end[first_idx], end[second_idx])
                yield pa.record_batch(
                    {
                        "pair": _pair_key(run[first_idx], run[second_idx]),
                        "source_id": batch["doc_id"].take(doc_idx[first_idx]),
                        "low": low,
                        "high": high,
                    }
                ).filter(high - low >= rules.min_source_words)

    # Aggregate each run's occurrences per block so tandem repeats produce only a few rows.
    block = F.floor(F.col("start") / _BLOCK_WORDS).alias("block")
    pair_sources = (
        bloom_semi_join(
            runs,
            pairs.select(F.explode(F.array("first", "second")).alias("run")),
            "run",
        )
        .repartition("doc_id")
        .groupBy("doc_id", "stretch", "run", block)
        .agg(*_span_aggregates("start", "end"))
        .groupBy("doc_id", "stretch")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end", "run"))).alias("runs")
        )
        .mapInArrow(pair_source_runs, "pair long, source_id long, low int, high int")
    )
    return bloom_semi_join(pair_sources, pairs, "pair")


def _source_blocks(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Fetch the source ``blocks`` of hashed words referenced by each document's ranges."""

    def split_into_blocks(batches: Batches) -> Batches:
        for chunk, words in iter_word_chunks(batches, Hasher()):
            doc_idx, block = expand_lengths(-(-words.counts // _BLOCK_WORDS))
            bounds = np.append(
                words.bounds[doc_idx] + block * _BLOCK_WORDS, words.bounds[-1]
            )
            yield pa.record_batch(
                {
                    "source_id": chunk["source_id"].take(doc_idx),
                    "block": block.astype(np.int32),
                    "words": to_binary_array(words.hashes.astype(np.uint32), bounds),
                }
            )

    block_keys = ranges.select(
        "doc_id",
        "source_id",
        F.explode(F.sequence("first_block", "last_block")).alias("block"),
    )
    sources = bloom_filter_rows(texts.toDF("source_id", "text"), ranges, "source_id")
    blocks = sources.mapInArrow(
        split_into_blocks, "source_id long, block int, words binary"
    )
    joined = salted_join(
        block_keys.distinct(), blocks, ["source_id", "block"], spread_by="doc_id"
    )
    block_list = F.collect_list(F.struct("source_id", "block", "words"))
    return joined.groupBy("doc_id").agg(block_list.alias("blocks"))


def _align_matches(
    texts: DataFrame, matches: DataFrame, known_passages: DataFrame, rules: PassageRules
) -> DataFrame:
    """Align ``matches`` with earlier texts and append each new passage to ``known_passages``."""

    def align_ranges(batches: Batches) -> Batches:
        for chunk, words in iter_word_chunks(batches, Hasher()):
            new_rows = []
            for doc_idx, hashes in enumerate(
                np.split(words.hashes, words.bounds[1:-1])
            ):
                (row,) = chunk.slice(doc_idx, 1).drop_columns("text").to_pylist()
                passages = _drop_nested_passages(_find_passages(row, hashes, rules))
                new_rows += [
                    {"doc_id": row["doc_id"], "passage": passage}
                    for passage in passages
                ]
            yield pa.RecordBatch.from_pylist(new_rows, _ALIGNED_SCHEMA)

    def to_block_index(position: Column) -> Column:
        return F.floor(F.greatest(position, F.lit(0)) / _BLOCK_WORDS).cast("int")

    ranges = materialize(
        matches.where("source_id < doc_id")
        .withColumn("first_block", to_block_index(F.col("low") - rules.reach))
        .withColumn("last_block", to_block_index(F.col("high") + rules.reach))
        .withColumn("own_block", to_block_index(F.col("start")))
        .groupBy("doc_id", "own_block", "source_id", "first_block", "last_block")
        .agg(*_span_aggregates("start", "end"), *_span_aggregates("low", "high"))
    )
    if ranges.isEmpty():
        return known_passages
    range_list = F.collect_list(
        F.struct("source_id", "start", "end", "low", "high")
    ).alias("ranges")
    alignment_input = (
        bloom_filter_rows(texts, ranges, "doc_id")
        .join(ranges.groupBy("doc_id").agg(range_list), "doc_id")
        .join(_source_blocks(texts, ranges), "doc_id")
        .join(_group_passages_by_doc(known_passages), "doc_id", "left")
    )
    return known_passages.union(
        materialize(
            alignment_input.mapInArrow(align_ranges, from_arrow_schema(_ALIGNED_SCHEMA))
        )
    )


def _find_passages(
    row: dict, hashes: np.ndarray, rules: PassageRules
) -> Iterator[tuple]:
    """Align the seed chains in a document's ranges, skipping those covered by known passages."""
    blocks = {
        (block["source_id"], block["block"]): block["words"] for block in row["blocks"]
    }
    covered = np.zeros(len(hashes), bool)
    for passage in row["passages"] or ():
        covered[passage["start"] : passage["end"]] = True
    for source_id, (offset, stop), (source_offset, source_stop) in _group_nearby_ranges(
        row["ranges"], rules.reach
    ):
        if (span_covered := covered[offset:stop]).all():
            continue
        first_block, block_offset = divmod(source_offset, _BLOCK_WORDS)
        block_ids = range(first_block, source_stop // _BLOCK_WORDS + 1)
        buffer = b"".join(blocks.get((source_id, block), b"") for block in block_ids)
        source = np.frombuffer(buffer, np.uint32)[
            block_offset : block_offset + source_stop - source_offset
        ].tolist()
        words = hashes[offset:stop].astype(np.uint32).tolist()
        for start, end, low, high, edits in find_new_alignments(
            words, source, span_covered, rules
        ):
            yield offset + start, offset + end, source_id, source_offset + low, source_offset + high, edits


def _group_nearby_ranges(ranges: list[dict], margin: int) -> Iterator[tuple]:
    """Yield ``(source_id, doc_span, source_span)`` for each group of nearby ranges."""
    by_source = defaultdict(list)
    for source_id, start, end, low, high in map(dict.values, ranges):
        spans = (max(start - margin, 0), end + margin), (
            max(low - margin, 0),
            high + margin,
        )
        by_source[source_id].append(spans)
    for source_id, span_pairs in sorted(by_source.items()):
        for start, end in merge_spans(doc_span for doc_span, _ in span_pairs):
            for span in merge_spans(
                source_span
                for doc_span, source_span in span_pairs
                if start <= doc_span[0] < end
            ):
                yield source_id, (start, end), span


def _drop_nested_passages(passages: Iterator[tuple]) -> list[tuple]:
    """Sort passages by start and drop any that are contained in another."""
    outermost: list[tuple] = []
    for passage in sorted(passages, key=lambda p: (p[0], -p[1], p[-1], p)):
        if not outermost or passage[1] > outermost[-1][1]:
            outermost.append(passage)
    return outermost


def _remove_passages(row: dict) -> dict:
    passages = _drop_nested_passages(
        tuple(passage.values()) for passage in row["passages"] or ()
    )
    text, spans = row["text"], merge_spans(passage[:2] for passage in passages)
    if spans:
        starts = [*(word.start() for word in _WORD_PATTERN.finditer(text)), len(text)]
        text = "".join(
            split_around_spans(
                text, [(starts[start], starts[end]) for start, end in spans]
            )
        )
    count = sum(end - start for start, end in spans)
    return {
        "doc_id": row["doc_id"],
        "text": text,
        "removed_words": count,
        "passages": passages,
    }
