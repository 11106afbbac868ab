"""Input preparation, sampling and join helpers for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.llm.batches import CHUNK_BYTES, iter_chunks
from eventpulse.operators.joins import join_lookup
from eventpulse.session import materialize

# Bloom filter size in 64-bit words; only nonzero words are broadcast.
_FILTER_WORDS = 1 << 19


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized, non-null ``text`` of every row."""
    return docs.select(F.col("doc_id").cast("long"), sanitized_text())


def map_text_chunks(
    transform_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    size: int = CHUNK_BYTES,
) -> Column:
    """Apply an Arrow UDF to each full text, producing a column of type ``return_type``.

    Each task calls ``transform_factory`` once and applies the result to chunks of about ``size`` bytes.
    """

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = transform_factory()
        for texts in batches:
            chunks = iter_chunks([pa.record_batch({"text": texts})], "text", size)
            yield pa.concat_arrays([transform(chunk["text"]) for chunk in chunks])

    # Mark as nondeterministic so the optimizer doesn't duplicate the call in every expression using it.
    return F.arrow_udf(transform_batches, return_type).asNondeterministic()(
        sanitized_text()
    )


def has_unique_key(df: DataFrame, key: str) -> bool:
    """Return whether ``key`` is unique, scanning only that column."""
    return df.groupBy(key).count().filter(F.col("count") > 1).isEmpty()


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the maximum row per key, ordered by the other columns.

    Uniqueness is checked on the key first, to avoid shuffling full rows when there are no duplicates.
    """
    df = df.filter(F.col(key).isNotNull())
    if has_unique_key(df, key):
        return df
    payload = F.struct(*(column for column in df.columns if column != key))
    return df.groupBy(key).agg(F.max(payload).alias("rest")).select(key, "rest.*")


def hash_fraction(key: Column) -> Column:
    """Hash ``key`` to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(key), 11) / 2.0**53


def bounded_sample(df: DataFrame, key: Column, size: int) -> DataFrame:
    """Return a deterministic sample of at most ``size`` rows, independent of partitioning.

    Rows are prefiltered so that the input to the final merge doesn't grow with the partition count.
    """
    return (
        df.filter(hash_fraction(key) * df.count() < 2 * size)
        .orderBy(hash_fraction(key))
        .limit(size)
    )


def assign_block(key: str, num_blocks: Column | int) -> Column:
    """Hash ``key`` to a uniformly distributed block ID from 0 to ``num_blocks - 1``."""
    return F.pmod(F.xxhash64(key), F.lit(num_blocks)).cast("int")


def explode_blocks(num_blocks: Column | int) -> Column:
    """Replicate a row once for each block ID from 0 to ``num_blocks - 1``."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks).cast("int") - 1))


def bloom_filter_rows(
    df: DataFrame, keys_df: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, plus false positives; ``left_anti`` keeps the rest.

    Broadcasts a Bloom filter of bounded size, so ``df`` is not shuffled.
    """
    word_index = assign_block(key, _FILTER_WORDS)
    bitmask = F.expr(
        f"shiftleft(1L, hash({key}, 1) & 63) | shiftleft(1L, hash({key}, 2) & 63)"
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, key: str, all_keys: DataFrame | None = None
) -> DataFrame:
    """Semi-join a wide ``df`` with ``keys_df`` on ``key``, shuffling few unmatched rows.

    A Bloom filter of bounded size prefilters the rows map-side before an exact join. If given
    ``all_keys``, a narrow table with every key in ``df``, that join is an anti-join against the
    filter's false positives. As long as Spark can broadcast those, no wide rows are shuffled.
    ``keys_df`` is evaluated several times.
    """
    candidates = bloom_filter_rows(df, keys_df, key)
    keys = keys_df.select(key).distinct()
    if all_keys is None:
        return join_lookup(candidates, keys, [key], "left_semi")
    false_positives = join_lookup(
        bloom_filter_rows(all_keys.select(key), keys_df, key), keys, [key], "left_anti"
    )
    return join_lookup(candidates, materialize(false_positives), [key], "left_anti")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Anti-join a wide ``df`` with ``keys_df`` on ``key``, shuffling only its Bloom filter hits.

    Both inputs are evaluated several times.
    """
    false_positives = join_lookup(
        bloom_filter_rows(df, keys_df, key), keys_df.select(key), [key], "left_anti"
    )
    return bloom_filter_rows(df, keys_df, key, "left_anti").unionByName(false_positives)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    share: int = 1024,
) -> DataFrame:
    """Join a narrow ``df`` to a wide ``lookup_df``, salting hot keys to about ``share`` rows per salt.

    Adaptive query execution detects skew from a join's input size in bytes. A hot key can stay below
    that threshold and still make one task write its lookup row millions of times, so its rows are
    salted with a hash of ``spread_by``. ``df`` is evaluated twice.
    """
    salt_counts = df.groupBy(*keys).agg(F.ceil(F.count("*") / share).alias("salts"))
    hot_keys = materialize(salt_counts.filter(F.col("salts") > 1))
    num_salts = F.coalesce("salts", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            join_lookup(side, hot_keys, keys, "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    salted = add_salt(df, assign_block(spread_by, num_salts))
    replicated = add_salt(lookup_df, explode_blocks(num_salts))
    return salted.join(replicated, [*keys, "salt"]).drop("salt")
