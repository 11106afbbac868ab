"""Exact top-k inner-product search, pruned by segment statistics at several resolutions.

When two vectors are split into segments of ``n`` components, their squared distance is at least the
sum over segments of ``n * ((mean - mean') ** 2 + (std - std') ** 2)`` (Hwang, Han and Ahn, 2012),
and the bound tightens as segments shrink. A candidate is pruned once the bound shows that its inner
product cannot reach the query's current k-th best score. Only the remaining candidates are scored
exactly.

Queries and candidates are both partitioned into blocks of bounded size, so neither is broadcast.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventpulse.llm.batches import expand_lengths
from eventpulse.llm.corpus import assign_block, explode_blocks, deduplicate_by_key
from eventpulse.session import materialize

# Components per segment, from coarse to fine. Each length must divide the first.
SEGMENT_LENGTHS = (16, 4, 2)
_QUERIES_AT_ONCE, _CANDIDATES_AT_ONCE = 128, 2048
_NO_SCORE = np.iinfo(np.int64).min + 1


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    is_valid = F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )
    return F.when(
        is_valid, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    block_queries: int = 2048,
    block_candidates: int = 16384,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the top ``k`` candidates of each query.

    Both inputs have ``vec_id`` and an integer array ``vector``. A query never matches its own id,
    and ties go to the smaller id. Rows with a null id, vector or component are dropped. Rows are
    deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded. The job fails
    if a score could overflow 64 bits.
    """
    queries = materialize(_select_valid_vectors(queries))
    candidates = materialize(_select_valid_vectors(candidates))
    num_query_blocks = max(1, math.ceil(queries.count() / block_queries))
    num_candidate_blocks = max(1, math.ceil(candidates.count() / block_candidates))
    queries = queries.select(
        "*",
        assign_block("vec_id", num_query_blocks).alias("row"),
        explode_blocks(num_candidate_blocks).alias("column"),
    )
    candidates = candidates.select(
        "*",
        explode_blocks(num_query_blocks).alias("row"),
        assign_block("vec_id", num_candidate_blocks).alias("column"),
    )

    def search_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block, k)

    block_results = (
        queries.groupBy("row", "column")
        .cogroup(candidates.groupBy("row", "column"))
        .applyInArrow(search_block, "query_id long, vec_id long, score long")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return block_results.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return deduplicate_by_key(
        typed.filter(F.forall("vector", lambda x: x.isNotNull())), "vec_id"
    )


def compute_segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return scaled segment means and standard deviations.

    The mapping preserves norms and never increases pairwise distances.
    """
    segments = vectors.reshape(len(vectors), vectors.shape[1] // length, length)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(length)


class _Vectors:
    """A batch of vectors from a block, with their segment statistics at every resolution."""

    def __init__(self, table: pa.Table, dim: int) -> None:
        vectors = table["vector"].combine_chunks()
        self.ids = table["vec_id"].to_numpy()
        self.exact = np.zeros((len(table), dim), np.int64)
        self.exact[expand_lengths(vectors.value_lengths().to_numpy())] = (
            vectors.flatten().to_numpy()
        )
        float_vectors = self.exact.astype(np.float64)
        self.squares = (float_vectors**2).sum(axis=1)
        self.levels = [
            compute_segment_statistics(float_vectors, length)
            for length in SEGMENT_LENGTHS
        ]


def _search_block(query_block: pa.Table, candidate_block: pa.Table, k: int) -> pa.Table:
    max_dim = max(
        pc.max(pc.list_value_length(t["vector"])).as_py() or 1
        for t in (query_block, candidate_block)
    )
    padded_dim = math.ceil(max_dim / SEGMENT_LENGTHS[0]) * SEGMENT_LENGTHS[0]
    # Start with small batches to establish a pruning threshold before most candidates are scanned.
    candidate_batches, start = [], 0
    while start < len(candidate_block):
        batch_size = min(max(start, 4 * k), _CANDIDATES_AT_ONCE)
        candidate_batches.append(
            _Vectors(candidate_block.slice(start, batch_size), padded_dim)
        )
        start += batch_size

    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(query_block), _QUERIES_AT_ONCE):
        queries = _Vectors(query_block.slice(start, _QUERIES_AT_ONCE), padded_dim)
        top_k = np.empty((3, 0), np.int64)
        thresholds = np.full(len(queries.ids), _NO_SCORE)
        for candidates in candidate_batches:
            top_k = np.hstack(
                [top_k, _score_candidates(queries, candidates, thresholds)]
            )
            top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
            rank = expand_lengths(np.bincount(top_k[0]))[1]
            thresholds[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1]
            top_k = top_k[:, rank < k]
        results.append(np.stack([queries.ids[top_k[0]], top_k[1], top_k[2]]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), np.hstack(results))))


def _score_candidates(
    queries: _Vectors, candidates: _Vectors, thresholds: np.ndarray
) -> np.ndarray:
    """Return query row, candidate id and score for the pairs that reach their query's threshold."""
    score_bound = math.sqrt(queries.squares.max() * candidates.squares.max())
    if score_bound >= 2.0**63 * (1 - 1e-9):
        raise OverflowError(
            "Inner products may exceed 64 bits; quantize with a smaller scale."
        )
    # The statistics preserve norms, so distance bounds and inner-product bounds are equivalent:
    # |q - x|^2 = |q|^2 + |x|^2 - 2 q.x. The tolerance allows for rounding error.
    cutoffs = thresholds - 1e-9 * score_bound
    pair_mask = queries.ids[:, None] != candidates.ids
    for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
        # While many pairs remain, a dense matrix product is faster than gathering individual pairs.
        if np.count_nonzero(pair_mask) * 16 > pair_mask.size:
            pair_mask &= query_stats @ candidate_stats.T >= cutoffs[:, None]
        else:
            pair_mask[pair_mask.copy()] = _products(
                query_stats, candidate_stats, pair_mask
            ) >= cutoffs.repeat(pair_mask.sum(axis=1))

    # Floating-point multiplication is much faster, and is exact while the sums stay below this limit.
    dtype = np.float32 if score_bound < 2.0**23 else np.int64
    scores = np.full(pair_mask.shape, _NO_SCORE - 1)
    scores[pair_mask] = _products(
        queries.exact.astype(dtype), candidates.exact.astype(dtype), pair_mask
    )
    row, column = np.nonzero(scores >= thresholds[:, None])
    return np.stack([row, candidates.ids[column], scores[row, column]])


def _products(left: np.ndarray, right: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return the inner products of the pairs selected by the ``wanted`` mask, in row-major order."""
    return np.concatenate(
        [right.compress(row_mask, axis=0) @ row for row, row_mask in zip(left, wanted)]
    )
