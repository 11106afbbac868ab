"""Jobs that apply the operators to the tables in a data directory. Each takes ``(spark, data)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.llm.corpus import read_table
from eventpulse.llm.decontamination import find_contamination
from eventpulse.llm.exact_repeats import remove_exact_repeats
from eventpulse.llm.license_catalog import build_license_catalog
from eventpulse.llm.licenses import identify_licenses
from eventpulse.llm.near_duplicates import cluster_near_duplicates
from eventpulse.llm.packing import pack_documents
from eventpulse.llm.passages import remove_shared_passages
from eventpulse.llm.quality import fit_quality, score_quality
from eventpulse.llm.secret_scan import PATTERNS, find_secrets, learn_secret_formats
from eventpulse.llm.topk_search import quantize, top_inner_products
from eventpulse.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    sample_labelled_texts,
    score_toxicity,
)

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def embedding_neighbours(spark: SparkSession, data: str) -> DataFrame:
    """Return the top 20 inner products for every 20th embedding, quantized in steps of 1/64."""
    vectors = read_table(spark, data, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def document_classes(spark: SparkSession, data: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the non-representative ones."""
    return cluster_near_duplicates(read_table(spark, data, "documents"))


def document_licenses(spark: SparkSession, data: str) -> DataFrame:
    """Identify the known licences that each document matches or contains."""
    return identify_licenses(
        read_table(spark, data, "documents"), build_license_catalog(spark)
    )


def document_quality(spark: SparkSession, data: str) -> DataFrame:
    """Score each document's quality with a model trained only on the corpus."""
    docs = read_table(spark, data, "documents")
    return score_quality(docs, fit_quality(docs))


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(docs: DataFrame, data: str) -> ToxicityModel:
    """Train a toxicity model on the non-holdout labels, using the texts in ``docs``."""
    labels = read_table(docs.sparkSession, data, "labels").filter(~held_out())
    return fit_toxicity(sample_labelled_texts(docs, labels))


def document_toxicity(spark: SparkSession, data: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out of training."""
    docs = read_table(spark, data, "documents")
    scored = score_toxicity(docs, train_toxicity_model(docs, data))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` for contexts up to 4096. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(docs, tokenizer_file, END_OF_DOCUMENT)


def packing_manifest(spark: SparkSession, data: str) -> DataFrame:
    """Return the placement of each packed piece, with a checksum instead of its token ids."""
    pieces = build_training_pieces(read_table(spark, data, "documents"))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def document_secrets(spark: SparkSession, data: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of pattern matches, plus all spans."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    docs = read_table(spark, data, "documents")
    return find_secrets(docs, learn_secret_formats(docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def shared_passages(spark: SparkSession, data: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return remove_shared_passages(read_table(spark, data, "documents"))


def benchmark_leaks(spark: SparkSession, data: str) -> DataFrame:
    """Find benchmark items in each document, allowing a character edit distance of up to 10%."""
    docs = read_table(spark, data, "documents")
    benchmark = read_table(spark, data, "benchmark")
    return find_contamination(docs, benchmark)


def repeated_bytes(spark: SparkSession, data: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remainder."""
    return remove_exact_repeats(
        read_table(spark, data, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
