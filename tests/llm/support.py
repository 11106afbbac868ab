"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wé xi yö zu".split()
# Column names that the operators also use.
CONFLICTING_COLUMNS = (
    "score",
    "keep",
    "spans",
    "matches",
    "row",
    "place",
    "node",
    "class_id",
    "digest",
    "id",
    "data",
    "start",
    "length",
    "license",
    "lines",
    "toxic",
    "passages",
    "source_id",
    "word",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, some of them short and frequent.

    Texts from different seeds share no long word sequence.
    """
    rng, words = random.Random(seed), []
    while len(words) < num_words:
        sentence = [
            "".join(rng.choices(SYLLABLES, k=rng.choice([1, 1, 2, 3, 4])))
            for _ in range(9)
        ]
        words += (" ".join(sentence).capitalize() + ".").split()
    return " ".join(words[:num_words])


def replace_words(text: str, step: int, first: int = 0) -> str:
    """Replace every ``step``-th word of ``text``, starting at index ``first``."""
    words = text.split()
    words[first::step] = [f"new{n}" for n in range(first, len(words), step)]
    return " ".join(words)


def table(spark: SparkSession, rows: list[tuple], id_col: str = "doc_id") -> DataFrame:
    """Build a multi-partition ``(id, text)`` DataFrame with extra columns to test name clashes."""
    schema = pa.schema({id_col: pa.int64(), "text": pa.string()})
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    extra_cols = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return spark.createDataFrame(arrow_table).repartition(3).select("*", *extra_cols)


def corpus(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, list(enumerate(texts)))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blanks, a duplicate, extreme ids, unusual Unicode and long texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (None, generate_text(1, 60)),
        (4, generate_text(2, 80)),
        (4, generate_text(2, 80)),
        (-(2**63), "İstanbul \0 𝒳 日本語 é"),
        (2**63 - 1, generate_text(3, 60_000)),
        (5, "x" * 50_000),
    ]


def by_id(result: DataFrame) -> dict:
    return {row["doc_id"]: row for row in result.toArrow().to_pylist()}
