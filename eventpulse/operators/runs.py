"""Run-length encoding of ordered values within each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventpulse.operators.joins import join_lookup
from eventpulse.session import materialize

_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column | None,
    value_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Collapse a key's consecutive rows with equal ``value_col`` (null-safe) into one row per run.

    ``order_col`` must be unique within a key, and ``block``, if given, must be non-decreasing in
    that order. The result has the keys, a 1-based ``run_no``, the run's ``length``, and the structs
    ``head`` and ``next_head``, which hold ``value_col`` and ``columns`` from the first row of the
    current run and of the next run.
    """
    if block is None:
        return _collapse_consecutive_rows(df, keys, order_col, value_col, columns)
    segments = _collapse_consecutive_rows(
        df.withColumn("_block", block), ["_block", *keys], order_col, value_col, columns
    )
    return _merge_block_runs(
        materialize(segments.withColumnRenamed("run_no", "piece_no")), keys, value_col
    )


def _collapse_consecutive_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    columns: Sequence[str],
) -> DataFrame:
    key_window = Window.partitionBy(*keys).orderBy(order_col)
    row_no = F.col("row_no")
    run_starts = df.select(
        *keys,
        order_col,
        F.struct(value_col, *columns).alias("head"),
        F.row_number().over(key_window).alias("row_no"),
        F.count("*").over(key_window.rowsBetween(*_UNBOUNDED_FRAME)).alias("rows"),
        F.equal_null(F.lag(value_col).over(key_window), value_col).alias("repeats"),
    ).filter((row_no == 1) | ~F.col("repeats"))
    return run_starts.select(
        *keys,
        F.row_number().over(key_window).cast("bigint").alias("run_no"),
        "head",
        (F.coalesce(F.lead(row_no).over(key_window), F.col("rows") + 1) - row_no).alias(
            "length"
        ),
        F.lead("head").over(key_window).alias("next_head"),
    )


def _merge_block_runs(
    segments: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Merge per-block run segments across block boundaries.

    An interior segment is already a complete run and only needs its run number, so the window
    over a whole key processes just the first and last segments of each block.
    """
    segment_no = F.col("piece_no")
    run_value = F.col("head")[value_col]
    is_boundary = (segment_no == 1) | F.isnull("next_head")
    key_window = Window.partitionBy(*keys).orderBy("_block", segment_no)
    continues_run = (F.row_number().over(key_window) > 1) & F.lag(run_value).over(
        key_window
    ).eqNullSafe(run_value)
    boundary_segments = (
        segments.filter(is_boundary)
        .withColumn(
            "new_runs",
            F.when(segment_no > 1, segment_no - 1).when(continues_run, 0).otherwise(1),
        )
        .withColumn("run_no", F.sum("new_runs").over(key_window))
        .withColumn(
            "following", F.coalesce("next_head", F.lead("head").over(key_window))
        )
    )

    run_window = (
        Window.partitionBy(*keys, "run_no")
        .orderBy("_block")
        .rowsBetween(*_UNBOUNDED_FRAME)
    )
    boundary_runs = boundary_segments.select(
        *keys,
        "run_no",
        "head",
        F.sum("length").over(run_window).alias("length"),
        F.last("following").over(run_window).alias("next_head"),
        (F.col("_block") == F.first("_block").over(run_window)).alias("is_start"),
    ).filter("is_start")

    offsets = boundary_segments.filter(segment_no > 2).select(
        *keys, "_block", (F.col("run_no") - segment_no).alias("runs_before")
    )
    interior_runs = join_lookup(
        segments.filter(~is_boundary), offsets, [*keys, "_block"]
    ).select(
        *keys,
        (F.col("runs_before") + segment_no).alias("run_no"),
        "head",
        "length",
        "next_head",
    )
    return boundary_runs.drop("is_start").unionByName(interior_runs)
