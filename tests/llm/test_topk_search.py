import math
import random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from eventpulse.definitions import load_definition
from eventpulse.llm import topk_search
from eventpulse.llm.queries import embedding_neighbours
from eventpulse.llm.topk_search import (
    SEGMENT_LENGTHS,
    quantize,
    compute_segment_statistics,
    top_inner_products,
)
from tests.support import rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors: dict, query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in sorted(query_ids):
        scores = {
            i: sum(a * b for a, b in zip(vectors[query_id], v))
            for i, v in vectors.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda i: (-scores[i], i))[:k]
        neighbours += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)
        ]
    return neighbours


def test_lower_bounds_tighten_with_finer_segments_and_never_exceed_distance():
    a, b = np.random.default_rng(0).normal(size=(2, 500, 64))
    bounds = [
        np.linalg.norm(
            compute_segment_statistics(a, length)
            - compute_segment_statistics(b, length),
            axis=1,
        )
        for length in SEGMENT_LENGTHS
    ]
    assert (np.diff([*bounds, np.linalg.norm(a - b, axis=1)], axis=0) >= -1e-9).all()


def test_sample_embedding_neighbours_match_brute_force(spark, sample):
    sample_rows = pq.read_table(f"{sample}/embeddings.parquet").to_pylist()
    vectors = {
        row["vec_id"]: [math.floor(64 * x) for x in row["embedding"]]
        for row in sample_rows
    }
    expected = brute_force_top_k(vectors, [i for i in vectors if i % 20 == 0], 20)
    assert rows(embedding_neighbours(spark, sample)) == expected


def test_neighbours_match_reference_query_with_edge_case_vectors(
    spark, sample, tmp_path
):
    sample_table = pq.read_table(
        f"{sample}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    edge_cases = [None, [], [0.5], [1.0, None], [math.nan], [-math.inf]]
    edge_case_table = pa.table(
        [[-20 * n for n in range(1, 7)], edge_cases], schema=sample_table.schema
    )
    embeddings = pa.concat_tables([sample_table, sample_table[:30], edge_case_table])
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    connection = duckdb.connect().register("embeddings", embeddings)
    expected = connection.sql(load_definition("embedding_neighbours")).fetchall()
    assert rows(embedding_neighbours(spark, str(tmp_path))) == sorted(expected)


@pytest.mark.parametrize("unit", [1, 2**27 + 1])
def test_top_k_is_exact_across_blocks_with_ties_and_mixed_dimensions(spark, unit):
    rng = random.Random(1)
    vectors = {
        i: [unit * rng.randint(-2, 2) for _ in range(rng.choice([0, 3, 20]))]
        for i in range(400)
    }
    df = spark.createDataFrame(vectors.items(), VECTOR_SCHEMA).withColumn(
        "score", F.lit("extra")
    )
    actual = top_inner_products(df, df, k=3, block_queries=150, block_candidates=150)
    assert rows(actual) == brute_force_top_k(vectors, vectors, 3)


def test_prunes_most_smooth_vectors_without_changing_results(monkeypatch):
    walks = np.random.default_rng(0).integers(-3, 4, (5000, 64)).cumsum(axis=1)
    block = pa.table({"vec_id": range(5000), "vector": walks.tolist()})
    exact_counts = []
    original_products = topk_search._products

    def products_spy(left, right, mask):
        exact_counts.append(mask.sum() * (left.dtype != np.float64))
        return original_products(left, right, mask)

    monkeypatch.setattr(topk_search, "_products", products_spy)
    actual = topk_search._search_block(block.slice(0, 5), block, k=5).to_pylist()
    expected = brute_force_top_k(dict(enumerate(walks.tolist())), range(5), 5)
    assert [tuple(row.values()) for row in actual] == [
        (q, i, score) for q, _, i, score in expected
    ]
    assert sum(exact_counts) < 0.02 * 5 * 5000


def test_ignores_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    input_rows = [
        (0, [1.0, -0.01]),
        (1, [0.5, 0.5]),
        (1, [0.5, 0.5]),
        (None, [9.0, 9.0]),
    ]
    df = spark.createDataFrame(
        [*input_rows, *enumerate(invalid_vectors, 2)], "vec_id long, x array<float>"
    )
    vectors = df.withColumn("vector", quantize(F.col("x"), 64))
    assert rows(top_inner_products(vectors, vectors)) == [
        (0, 1, 1, 2016),
        (1, 1, 0, 2016),
    ]
    assert rows(top_inner_products(vectors, vectors.limit(0))) == []
    assert rows(top_inner_products(vectors.limit(0), vectors.limit(0))) == []


def test_raises_on_int64_overflow(spark):
    vectors = spark.createDataFrame([(0, [2**40]), (1, [2**40])], VECTOR_SCHEMA)
    with pytest.raises(PythonException, match="64 bits"):
        top_inner_products(vectors, vectors).collect()
