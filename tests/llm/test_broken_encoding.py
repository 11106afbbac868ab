"""Tests for invalid UTF-8, which can occur in crawled text. The corrupt data is synthetic."""

import pytest
from pyspark.sql import functions as F

from eventpulse.llm import queries
from eventpulse.llm.corpus import read_table
from eventpulse.llm.exact_repeats import remove_exact_repeats
from tests.llm.support import generate_text, table
from tests.support import rows

INVALID_UTF8_TEXTS = [
    generate_text(n // 2, 70).encode() + b" caf\xe9 \xff token=madeupvalue"
    for n in range(3)
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> list[str]:
    """Return two data folders: one with invalid UTF-8, one with replacement characters instead."""
    paths = []
    for texts in (
        INVALID_UTF8_TEXTS,
        [text.decode(errors="replace").encode() for text in INVALID_UTF8_TEXTS],
    ):
        paths.append(folder := str(tmp_path_factory.mktemp("encoding")))
        docs = spark.createDataFrame(
            enumerate(texts), "doc_id long, text binary"
        ).coalesce(1)
        tables = {
            "documents": docs.withColumn("text", F.col("text").cast("string")),
            "labels": docs.select("doc_id", F.lit(0).alias("toxic")),
            "benchmark": table(spark, [(0, generate_text(1, 30))], "item_id"),
        }
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}.parquet")
    return paths


@pytest.mark.parametrize(
    "query",
    [
        queries.document_classes,
        queries.document_quality,
        queries.document_toxicity,
        queries.packing_manifest,
        queries.document_secrets,
        queries.shared_passages,
        queries.benchmark_leaks,
    ],
)
def test_invalid_bytes_are_read_as_replacement_characters(spark, folders, query):
    actual, expected = (
        query(spark, folder).orderBy("doc_id").collect() for folder in folders
    )
    assert actual == expected and len(actual) >= len(INVALID_UTF8_TEXTS)


def test_remove_exact_repeats_preserves_invalid_bytes(spark, folders):
    deduplicated = remove_exact_repeats(read_table(spark, folders[0], "documents"))
    assert rows(deduplicated, "doc_id", "kept") == [
        (0, b""),
        (1, b""),
        (2, INVALID_UTF8_TEXTS[2]),
    ]
