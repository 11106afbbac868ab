"""Skew handling for hot keys, such as a shared guest account."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpulse.operators.joins import join_lookup
from eventpulse.session import materialize

# Session config for the minimum row count at which a key is considered hot.
HOT_KEY_ROWS_CONF = "spark.eventpulse.busyKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000
_ROWS_PER_TASK = 250_000


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the approximate ``row_count``.

    For windows and aggregations, adaptive execution can only coalesce partitions. It also uses
    their compressed size, which is far smaller than the memory that sorts and hash tables need.
    """
    if row_count <= _ROWS_PER_TASK:
        return df.repartition(*keys)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(-(-row_count // _ROWS_PER_TASK), parallelism), *keys)


def apply_with_skew_split(
    df: DataFrame, key: str, transform: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Apply ``transform(subset, is_hot)`` to regular and hot keys separately and union the results.

    Regular keys are already partitioned by ``key``, so any number of windows and aggregations over
    them costs one shuffle. However many hot keys there are, ``transform`` must distribute each one
    across many tasks. Their rows are materialized once, so it can read them repeatedly.
    """
    key_counts = (
        df.groupBy(key)
        .count()
        .withColumn("_is_busy", F.col("count") >= _get_hot_key_threshold(df))
    )
    # One row per hot key, plus one for all regular keys combined.
    grouped_counts = key_counts.groupBy(
        "_is_busy", F.when(F.col("_is_busy"), F.col(key)).alias(key)
    )
    key_counts = materialize(grouped_counts.agg(F.sum("count").alias("count")))
    row_counts = dict(key_counts.groupBy("_is_busy").sum("count").collect())
    regular_row_count = row_counts.get(False, 0)
    hot_row_count = row_counts.get(True, 0)
    if not hot_row_count:
        return transform(repartition_by_keys(df, [key], regular_row_count), False)
    hot_keys = key_counts.filter("_is_busy").select(key)
    regular_df = repartition_by_keys(
        join_lookup(df, hot_keys, [key], "left_anti"), [key], regular_row_count
    )
    hot_df = materialize(join_lookup(df, hot_keys, [key], "left_semi"))
    return transform(regular_df, False).unionByName(transform(hot_df, True))


def deduplicate_and_choose_blocks(
    df: DataFrame,
    is_hot: bool,
    keys: Sequence[str],
    order_cols: Sequence[str],
    block: Column | None = None,
    deduplicate: Callable[[DataFrame], DataFrame] = lambda df: df.distinct(),
) -> tuple[DataFrame, Column | None]:
    """Deduplicate a subset from :func:`apply_with_skew_split` and choose its block expression.

    Regular keys need no blocks. Hot keys use ``block`` unless it is missing or would overload one
    task, as when a producer's clock is stuck. In that case the rows are range-partitioned on
    ``keys`` and ``order_cols``, then materialized to keep the sampled boundaries stable.
    """
    if not is_hot:
        return deduplicate(df), None
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if block is not None:
        block_counts = df.groupBy(*keys, block).count()
        max_block_rows, total_rows = block_counts.agg(
            F.max("count"), F.sum("count")
        ).first()
        if max_block_rows < max(
            _get_hot_key_threshold(df), total_rows / num_partitions
        ):
            return deduplicate(df), block
    # Blocks are hash-partitioned, so the load is balanced only with several blocks per task.
    partitioned_df = deduplicate(df).repartitionByRange(
        4 * num_partitions, *keys, *order_cols
    )
    return materialize(
        partitioned_df.withColumn("_block", F.spark_partition_id())
    ), F.col("_block")


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))
