"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input
columns, and all stages return an empty result for empty input. Each stage also lowers the session's
Arrow batch size unless it is already configured.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.llm.corpus import read_table
from eventpulse.llm.decontamination import drop_contaminated
from eventpulse.llm.near_duplicates import drop_near_duplicates
from eventpulse.llm.queries import train_toxicity_model, build_training_pieces
from eventpulse.llm.secret_scan import learn_secret_formats, redact_secrets
from eventpulse.llm.storage import read_or_compute
from eventpulse.llm.toxicity import drop_toxic
from eventpulse.session import build_session, new_scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 21


def _with_small_arrow_batches(stage: Stage) -> Stage:
    """Wrap a stage to limit the Arrow batch size, unless it is already configured.

    The JVM and its Python workers each buffer several batches of text, 64 MB each by default.
    The setting is not restored because the caller evaluates the lazy result after the call returns.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(_BATCH_SETTING, None) is None:
            spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_arrow_batches
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Rows with null or empty text are kept.

    The model is trained on the labelled documents in ``sf_dir``, so ``docs`` need not include any.
    """
    return drop_toxic(
        docs, train_toxicity_model(read_table(spark, sf_dir, "documents"), sf_dir)
    )


@_with_small_arrow_batches
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest ``doc_id``.

    Blank texts form a single group. Rows with a null ``doc_id`` are dropped.
    """
    return drop_near_duplicates(docs)


@_with_small_arrow_batches
def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@_with_small_arrow_batches
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars`` (null for null text). No rows are dropped."""
    masked_df = redact_secrets(docs, learn_secret_formats(docs))
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


@_with_small_arrow_batches
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs as pieces of packed sequences. Null text is treated as empty."""
    return build_training_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet under the stage's name.

    Results are written to ``output``, which defaults to a new path in the shared scratch directory.
    Reusing the ``output`` of an interrupted run resumes after its last completed stage, so use a
    different ``output`` for different input data.
    """
    output = output or new_scratch_path(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = read_or_compute(
            spark, f"{output}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="the input tables"
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="reuse it to resume"
    )
    args = parser.parse_args()
    run(build_session(), args.data, args.output)


if __name__ == "__main__":
    main()
