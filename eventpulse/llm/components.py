"""Distributed connected components for large or skewed graphs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpulse.llm.batches import Batches
from eventpulse.operators.joins import join_lookup
from eventpulse.session import materialize

EDGE_SCHEMA = "node long, root long"
_EDGE_BATCH_SIZE = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node ID in its component.

    ``edges`` has the same two columns and is undirected. Roots get no output row of their own. Uses
    the large-star/small-star algorithm of Kiveris et al. (2014), implemented with aggregations and
    joins so that no task holds a node's full adjacency list. Each task also contracts its edges
    locally, which eliminates most iterations.
    """
    # A graph that fits in one partition converges in a single iteration.
    edges = edges.hint("rebalance")
    while True:
        # Sort so that edge contraction is deterministic across task retries.
        sorted_edges = edges.sortWithinPartitions("root", "node")
        edges = materialize(
            sorted_edges.mapInArrow(_contract_edges, EDGE_SCHEMA).distinct()
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a star forest that links each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate((left, right)), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (ancestors := roots[roots])).any():
            roots = ancestors
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[non_root], "root": nodes[roots[non_root]]})


def _contract_edges(batches: Batches) -> Batches:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()]))
        if (num_edges := num_edges + len(batch)) >= _EDGE_BATCH_SIZE:
            yield build_star_edges(*np.hstack(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield build_star_edges(*np.hstack(buffer))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = F.struct(F.col("root").alias("node"), F.col("node").alias("root"))
    return edges.select(F.inline(F.array(F.struct("node", "root"), reverse_edge)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    neighbours = _symmetrize_edges(edges).groupBy("node")
    node_stats = neighbours.agg(F.min("root").alias("least"), F.count("*").alias("n"))
    return node_stats.filter(
        (F.col("least") < F.col("node")) & (F.col("n") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, or to itself if smaller."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = join_lookup(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    child = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return join_lookup(edges, min_neighbours, ["node"]).select(
        child.alias("node"), F.col("least").alias("root")
    )
