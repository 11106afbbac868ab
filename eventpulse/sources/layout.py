"""Repartitioning to control the output file size of partitioned tables."""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpulse.operators.joins import join_lookup

# Estimated bytes per field: its slot, padding and share of the per-row sort overhead.
_FIELD_BYTES = 20
_VARIABLE_LENGTH_TYPES = ("string", "binary", "array", "map", "struct")


def repartition_by_file_size(
    df: DataFrame, partition_col: str, target_bytes: int
) -> DataFrame:
    """Spread each ``partition_col`` value evenly over the fewest tasks of ``target_bytes`` each.

    Sizing uses in-memory row size to bound the sort for each file. Shuffle size gives no such
    bound because compression ratios vary. Collects one row per table partition to the driver.
    """
    num_files = F.ceil(F.sum(_estimate_row_bytes(df)) / target_bytes).alias("_files")
    file_counts = df.groupBy(partition_col).agg(num_files).toArrow()
    task_ranges = file_counts.append_column(
        "_end", pc.cumulative_sum(file_counts["_files"])
    )
    task_ranges_df = F.broadcast(df.sparkSession.createDataFrame(task_ranges))
    # Salt the hash with the input partition ID so duplicate rows don't all go to the same task.
    row_hash = F.xxhash64(*df.columns, F.spark_partition_id())
    return (
        join_lookup(df, task_ranges_df, [partition_col])
        .withColumn(
            "_task", (F.col("_end") - 1 - F.pmod(row_hash, F.col("_files"))).cast("int")
        )
        .repartitionById(pc.sum(file_counts["_files"]).as_py() or 1, "_task")
        .select(df.columns)
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    var_length_cols = [
        name for name, dtype in df.dtypes if dtype.startswith(_VARIABLE_LENGTH_TYPES)
    ]
    lengths = (
        F.zeroifnull(F.octet_length(F.col(name).cast("string")))
        for name in var_length_cols
    )
    return sum(lengths, F.lit(_FIELD_BYTES * len(df.columns)))
