"""Cluster near-duplicate documents using DartMinHash LSH with exact similarity verification.

Documents that match on a signature band share a bucket. Buckets are never capped or expanded into
all pairs:

1. Exact duplicates are collapsed into one representative.
2. Each member is compared with its bucket's leader, the member with the smallest ID. This resolves
   a group of near-duplicates in linear time.
3. Boilerplate fills buckets with documents that overlap only partially. Members of large buckets
   are pruned if they can't reach the threshold because too many of their shingles appear in no
   other such member.
4. Remaining members outside their bucket's largest cluster are compared with the whole bucket, in
   tiles of bounded size that emit only a spanning forest.
"""

from __future__ import annotations

from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventpulse.llm.batches import (
    Batches,
    to_binary_array,
    mark_group_starts,
    iter_chunks,
    expand_lengths,
    flatten_bytes,
    lengths_to_offsets,
)
from eventpulse.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
)
from eventpulse.llm.corpus import (
    assign_block,
    explode_blocks,
    bloom_semi_join,
    has_unique_key,
    deduplicate_by_key,
    salted_join,
    bloom_filter_rows,
    select_texts,
    bloom_anti_join,
)
from eventpulse.llm.darts import compute_dart_signatures
from eventpulse.llm.hashing import Hasher, mix64
from eventpulse.operators.joins import join_lookup
from eventpulse.session import materialize, materialize_bucketed, scoped_conf

# Approximate maximum shingles per side of a tile, unless a single document has more.
_TILE_SHINGLES = 1 << 18
_COLUMN_BATCH_SIZE = 1 << 12
# Above this many pairs per leader, shuffling the leader is cheap relative to the comparisons.
_LEADER_SKEW_THRESHOLD = 64


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 6,
    tile_documents: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest ID in its cluster) and ``is_duplicate``.

    Reads ``doc_id`` and ``text``. Two documents are linked if the count-weighted Jaccard similarity
    of their lowercased word shingles is at least ``threshold``; clusters are the connected
    components. There are no false-positive links, and with the default bands the false-negative
    probability at similarity 0.8 is 6e-5.

    A text shorter than a shingle counts as one shingle, so null and blank texts form one cluster.
    Rows are deduplicated by ``doc_id``, keeping the greatest text, and rows with a null ``doc_id``
    are dropped.
    """
    texts = deduplicate_by_key(select_texts(docs), "doc_id")
    sketches = materialize(_compute_sketches(texts, shingle_words, bands, band_size))
    representatives = sketches.groupBy("digest").agg(F.min("doc_id").alias("node"))
    doc_to_node = materialize(
        join_lookup(sketches, representatives, ["digest"]).select("doc_id", "node")
    )

    members = materialize(
        _find_shared_buckets(sketches, folded=doc_to_node.filter("doc_id != node"))
    )
    candidate_ids = members.select(F.col("node").alias("doc_id"))
    shingles = _materialize_shingles(
        bloom_semi_join(texts, candidate_ids, "doc_id", all_keys=doc_to_node),
        shingle_words,
    )

    roots = connected_components(_leader_links(members, shingles, threshold))
    is_large_bucket = F.col("size") > tile_documents
    large_bucket_members = _without_loners(
        members.filter(is_large_bucket), shingles, threshold
    )
    members = materialize(
        _with_class_id(
            members.filter(~is_large_bucket).unionByName(large_bucket_members), roots
        )
    )
    tiles = _plan_comparison_tiles(members, tile_documents)
    roots = connected_components(
        roots.unionByName(_tile_links(tiles, shingles, threshold))
    )
    return _with_class_id(doc_to_node, roots).select(
        "doc_id",
        "class_id",
        (F.col("doc_id") != F.col("class_id")).alias("is_duplicate"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row of ``docs``, with all its columns, per ``cluster_near_duplicates`` cluster.

    The row with the smallest ``doc_id`` is kept. Rows with a null ``doc_id`` are dropped.
    """
    duplicate_ids = (
        cluster_near_duplicates(docs, **options).filter("is_duplicate").select("doc_id")
    )
    rows = docs.filter(F.isnotnull("doc_id")).select(
        "doc_id", F.struct("*").alias("row")
    )
    if not has_unique_key(rows, "doc_id"):
        row_num = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(F.desc("row.text"))
        )
        rows = rows.withColumn("place", row_num).filter(F.col("place") == 1)
    return rows.join(materialize(duplicate_ids), "doc_id", "anti").select("row.*")


def _with_class_id(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots, "node", "left")
    return joined.withColumn("class_id", F.coalesce("root", "node")).drop("root")


def _hash_shingles(
    texts: pa.Array, hasher: Hasher, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes, sorted within each text, and the per-text offsets."""
    words = hasher.words(pc.utf8_lower(texts))
    counts = np.maximum(words.counts - length + 1, 1)
    text_idx, shingle_idx = expand_lengths(counts)
    starts = words.bounds[text_idx] + shingle_idx
    hashes = hasher.ranges(
        words.hashes, starts, np.minimum(starts + length, words.bounds[text_idx + 1])
    )
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets):
        hashes[start:stop].sort()
    return hashes, offsets


def _count_shingles(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and occurrence count of each distinct shingle within each text."""
    is_group_start = mark_group_starts(hashes)
    is_group_start[offsets[:-1]] = True
    group_starts = np.flatnonzero(is_group_start)
    return group_starts, np.diff(group_starts, append=len(hashes))


def _compute_sketches(
    texts: DataFrame, shingle_words: int, bands: int, band_size: int
) -> DataFrame:
    def build_sketches(batches: Batches) -> Batches:
        hasher = Hasher()
        signature_size = bands * band_size
        # Even for a short text, the darts use as much memory as several kilobytes of text.
        for chunk in iter_chunks(batches, "text", row_overhead=8 * signature_size):
            hashes, offsets = _hash_shingles(chunk["text"], hasher, shingle_words)
            group_starts, counts = _count_shingles(hashes, offsets)
            signatures = compute_dart_signatures(
                hashes[group_starts],
                counts,
                np.searchsorted(group_starts, offsets),
                signature_size,
            )
            bucket_keys = (
                mix64(signatures, np.arange(signature_size))
                .reshape(-1, band_size)
                .sum(axis=1)
            )
            digests = [
                blake2b(hashes[start:end], digest_size=16).digest()
                for start, end in pairwise(offsets)
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "digest": pa.array(digests, pa.binary()),
                    "weight": np.diff(offsets),
                    "buckets": pa.ListArray.from_arrays(
                        np.arange(len(chunk) + 1) * bands, bucket_keys.view(np.int64)
                    ),
                }
            )

    return texts.mapInArrow(
        build_sketches, "doc_id long, digest binary, weight long, buckets array<long>"
    )


def _find_shared_buckets(sketches: DataFrame, folded: DataFrame) -> DataFrame:
    """Return ``bucket, node, weight, leader, size`` for buckets with more than one member.

    The exact duplicates in ``folded`` are excluded. The min/max aggregation already identifies both
    members of a two-member bucket, so only larger buckets need a lookup join.
    """
    spark = sketches.sparkSession
    node = F.col("doc_id").alias("node")
    size = F.col("size")
    representatives = bloom_anti_join(sketches, folded, "doc_id")
    members = representatives.select(F.explode("buckets").alias("bucket"), node)
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"),
        F.max("node").alias("last"),
        F.count("*").alias("size"),
    )
    # A task holds all its buckets in memory, so cap its input at the advisory partition size.
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    with scoped_conf(spark, {"spark.sql.files.maxPartitionBytes": advisory_size}):
        buckets = materialize(buckets.filter(size > 1))

    pair_members = buckets.filter(size == 2).withColumn(
        "node", F.explode(F.array("leader", "last"))
    )
    larger_buckets = buckets.filter(size > 2)
    candidates = pair_members.unionByName(
        join_lookup(
            bloom_filter_rows(members, larger_buckets, "bucket"),
            larger_buckets,
            ["bucket"],
        )
    )
    return candidates.join(sketches.select(node, "weight"), "node").drop("last")


def _shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Hash each shingle with its occurrence index, reducing weighted Jaccard to set Jaccard."""

    def build_shingle_sets(batches: Batches) -> Batches:
        hasher = Hasher()
        for chunk in iter_chunks(batches, "text"):
            hashes, offsets = _hash_shingles(chunk["text"], hasher, shingle_words)
            occurrence_hashes = mix64(
                hashes, expand_lengths(_count_shingles(hashes, offsets)[1])[1]
            )
            yield pa.record_batch(
                {
                    "node": chunk["doc_id"],
                    "shingles": to_binary_array(occurrence_hashes, offsets),
                }
            )

    return texts.mapInArrow(build_shingle_sets, "node long, shingles binary")


def _materialize_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Materialize the shingle sets bucketed by ``node`` so downstream joins don't shuffle them.

    Repartitions before shingling because the texts are smaller than their shingle sets.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shingles = _shingle_sets(texts.repartition(num_partitions, "doc_id"), shingle_words)
    return materialize_bucketed(shingles, "node", num_partitions)


def _is_similar(intersection, total, threshold: float):
    """Check whether Jaccard similarity meets ``threshold``; ``total`` is the sum of set sizes."""
    return intersection / (total - intersection) >= threshold


def _leader_links(
    members: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    def verify_pairs(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, "both"):
            pair_hashes = (
                np.sort(np.frombuffer(buffer, np.uint64))
                for buffer in chunk["both"].to_pylist()
            )
            is_match = [
                _is_similar((hashes[1:] == hashes[:-1]).sum(), len(hashes), threshold)
                for hashes in pair_hashes
            ]
            yield chunk.select(["node", "root"]).filter(np.array(is_match))

    pairs = members.select("node", F.col("leader").alias("root")).filter("node != root")
    pairs = materialize(pairs.distinct())
    return (
        _with_root_shingles(pairs, shingles)
        .join(shingles, "node")
        .select("node", "root", F.concat("shingles", "root_shingles").alias("both"))
        .mapInArrow(verify_pairs, EDGE_SCHEMA)
    )


def _with_root_shingles(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Join each pair to its leader's bucketed shingles, using a salted join for skewed leaders."""
    leader_shingles = shingles.toDF("root", "root_shingles")
    pair_counts = pairs.groupBy("root").count()
    skewed_keys = materialize(
        pair_counts.filter(F.col("count") > _LEADER_SKEW_THRESHOLD).select("root")
    )
    regular_pairs = join_lookup(pairs, skewed_keys, ["root"], "left_anti").join(
        leader_shingles, "root"
    )
    skewed_pairs = join_lookup(pairs, skewed_keys, ["root"], "left_semi")
    return regular_pairs.unionByName(
        salted_join(
            skewed_pairs,
            leader_shingles.join(skewed_keys, "root", "semi"),
            ["root"],
            spread_by="node",
        )
    )


def _without_loners(
    members: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    """Keep members whose fraction of shingles shared with others is at least ``threshold``."""

    def explode_shingles(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, "shingles"):
            data, offsets = flatten_bytes(chunk["shingles"])
            nodes = chunk["node"].take(expand_lengths(np.diff(offsets) // 8)[0])
            yield pa.record_batch(
                {"node": nodes, "shingle": np.frombuffer(data, np.int64)}
            )

    unshared_counts = (
        shingles.join(members.select("node"), "node", "semi")
        .mapInArrow(explode_shingles, "node long, shingle long")
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter(F.col("holders") == 1)
        .groupBy("node")
        .count()
    )
    max_similarity = (F.col("weight") - F.zeroifnull("count")) / F.col("weight")
    return (
        members.join(unshared_counts, "node", "left")
        .filter(max_similarity >= threshold)
        .drop("count")
    )


def _plan_comparison_tiles(members: DataFrame, tile_documents: int) -> DataFrame:
    """Partition the comparisons that could still merge two clusters into tiles.

    Each tile compares one block of a bucket's outliers (members outside its largest cluster) with
    one block of all its members. The leader is excluded, as it was already compared with them all.
    """

    def compute_num_blocks(num_docs: Column, shingles: Column) -> Column:
        required_blocks = F.ceil(
            F.greatest(num_docs / tile_documents, shingles / _TILE_SHINGLES)
        )
        return F.least(required_blocks, num_docs)

    members = members.filter("node != leader")
    cluster_stats = members.groupBy("bucket", "class_id").agg(
        F.count("*").alias("n"), F.sum("weight").alias("weight")
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        F.max(F.struct("n", "class_id", "weight")).alias("main"),
        F.sum("n").alias("n"),
        F.sum("weight").alias("weight"),
    )
    num_members = F.col("n")
    weight = F.col("weight")
    largest_cluster = F.col("main")
    tile_layout = bucket_stats.filter(num_members > largest_cluster["n"]).select(
        "bucket",
        largest_cluster["class_id"].alias("main_class"),
        compute_num_blocks(
            num_members - largest_cluster["n"], weight - largest_cluster["weight"]
        ).alias("rows"),
        compute_num_blocks(num_members, weight).alias("columns"),
    )
    members = materialize(join_lookup(members, tile_layout, ["bucket"]))
    num_rows = F.col("rows")
    num_columns = F.col("columns")
    id_cols = ("bucket", "node", "class_id")
    outliers = members.filter("class_id != main_class").select(
        *id_cols,
        assign_block("node", num_rows).alias("row"),
        explode_blocks(num_columns).alias("column"),
    )
    all_members = members.select(
        *id_cols,
        explode_blocks(num_rows).alias("row"),
        assign_block("node", num_columns).alias("column"),
    )
    return outliers.withColumn("stray", F.lit(True)).unionByName(
        all_members.withColumn("stray", F.lit(False))
    )


def _tile_links(tiles: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    def compare_tiles(batches: Batches) -> Batches:
        for batch in batches:
            for outliers, all_members in zip(batch["strays"], batch["everyone"]):
                left_clusters, left_sets = outliers.values.flatten()
                right_clusters, right_sets = all_members.values.flatten()
                left_idx, right_idx = np.nonzero(
                    _is_similar(*_compute_overlaps(left_sets, right_sets), threshold)
                )
                left = left_clusters.to_numpy()[left_idx]
                right = right_clusters.to_numpy()[right_idx]
                if (left != right).any():
                    yield build_star_edges(left, right)

    member = F.struct("class_id", "shingles")
    return (
        tiles.join(shingles, "node")
        .repartition("bucket", "row", "column")
        .groupBy("bucket", "row", "column")
        .agg(
            F.collect_list(F.when(F.col("stray"), member)).alias("strays"),
            F.collect_list(F.when(~F.col("stray"), member)).alias("everyone"),
        )
        .filter((F.size("strays") > 0) & (F.size("everyone") > 0))
        .mapInArrow(compare_tiles, EDGE_SCHEMA)
    )


def _compute_overlaps(left: pa.Array, right: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection size and the sum of sizes for each pair of left and right sets."""
    data, offsets = flatten_bytes(pa.concat_arrays([left, right]))
    elements = np.frombuffer(data, np.uint64)
    sizes = np.diff(offsets) // 8
    order = np.argsort(elements)
    set_idx = expand_lengths(sizes)[0][order]
    element_idx = np.cumsum(mark_group_starts(elements[order])) - 1
    left_counts = np.bincount(element_idx, set_idx < len(left))
    is_shared = (left_counts > 0) & (left_counts < np.bincount(element_idx))
    set_idx = set_idx[is_shared[element_idx]]
    column_idx = (np.cumsum(is_shared) - 1)[element_idx[is_shared[element_idx]]]

    intersections = np.zeros((len(left), len(right)))
    num_columns = is_shared.sum()
    for start in range(0, num_columns, _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(column_idx, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(sizes), min(_COLUMN_BATCH_SIZE, num_columns - start)), np.float32
        )
        incidence[set_idx[batch], column_idx[batch] - start] = 1
        intersections += incidence[: len(left)] @ incidence[len(left) :].T
    return intersections, np.add.outer(sizes[: len(left)], sizes[len(left) :])
