"""Per-key next-row lookups, running totals and as-of joins.

Given a ``block`` expression, which must be non-decreasing in the sort order, an operator processes
the blocks of a key in parallel. This affects how the work is distributed, not the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventpulse.functions.clock import (
    MINUTE,
    to_micros,
    micros_between,
    time_bucket_index,
)
from eventpulse.functions.columns import all_not_null
from eventpulse.operators.joins import join_lookup, union_all
from eventpulse.operators.skew import (
    deduplicate_and_choose_blocks,
    apply_with_skew_split,
)
from eventpulse.operators.totals import (
    AggregateSpecs,
    aggregate_inputs,
    merge_aggregates,
    merge_aggregates_over,
)


def time_block(time_col: str) -> Column:
    """Return a one-minute block index for rows ordered by time."""
    return time_bucket_index(time_col, MINUTE)


def magnitude_block(value_col: str) -> Column:
    """Return a log-scale block index for any finite number; each block spans about 1.6%."""
    return F.floor(
        F.signum(value_col) * F.log1p(F.abs(F.col(value_col).cast("double"))) * 64
    )


def position_block(position_col: str) -> Column:
    """Return a block index for rows ordered by log position; each block spans 65,536 positions."""
    return F.shiftright(position_col, 16)


def with_next_row(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    block: Column | None,
    columns: Sequence[str],
) -> DataFrame:
    """Add a ``next`` struct with ``columns`` from the key's next row, or null for its last row.

    For most rows, the next row is in the same block. Only the first and last rows of each block
    go through the window over the whole key.
    """
    next_row = F.lead(F.struct(*columns))
    if block is None:
        return df.withColumn(
            "next", next_row.over(Window.partitionBy(*keys).orderBy(*order_cols))
        )

    block_window = Window.partitionBy("_block", *keys).orderBy(*order_cols)
    key_window = Window.partitionBy(*keys).orderBy("_block", F.desc("_is_first"))
    is_last = F.isnull("next")
    blocked_df = df.withColumn("_block", block).withColumns(
        {
            "next": next_row.over(block_window),
            "_is_first": F.row_number().over(block_window) == 1,
        }
    )
    block_last_rows = (
        blocked_df.filter(F.col("_is_first") | is_last)
        .withColumn("_beyond", next_row.over(key_window))
        .filter(is_last)
        .drop("next")
        .withColumnRenamed("_beyond", "next")
    )
    return (
        blocked_df.filter(~is_last)
        .unionByName(block_last_rows)
        .drop("_block", "_is_first")
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column | None,
    running: AggregateSpecs,
    overall: AggregateSpecs | None = None,
) -> DataFrame:
    """Add per-key aggregates: ``running`` up to each row (including ties), ``overall`` for all rows.

    ``order_col`` must not contain nulls. Each block starts with a seed row that carries aggregates
    from the other blocks, so the row-level window never spans more than one block.
    """
    overall = overall or {}
    agg_specs = {**running, **overall}
    key_window = Window.partitionBy(*keys)
    df = df.withColumns(aggregate_inputs(agg_specs))
    if block is None:
        return df.withColumns(
            merge_aggregates_over(running, key_window.orderBy(order_col))
            | merge_aggregates_over(overall, key_window)
        )

    blocked_df = df.withColumn("_block", block)
    preceding_window = key_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seed_rows = (
        blocked_df.groupBy("_block", *keys)
        .agg(*merge_aggregates(agg_specs))
        .withColumns(
            merge_aggregates_over(running, preceding_window)
            | merge_aggregates_over(overall, key_window)
        )
    )
    block_window = Window.partitionBy("_block", *keys).orderBy(
        F.asc_nulls_first(order_col)
    )
    overall_columns = {name: F.first(name).over(block_window) for name in overall}
    return (
        union_all([blocked_df, seed_rows])
        .withColumns(merge_aggregates_over(running, block_window) | overall_columns)
        .filter(F.isnotnull(order_col))
        .drop("_block")
    )


def join_as_of(
    left_df: DataFrame,
    left_time_col: str,
    events: DataFrame,
    event_time_col: str,
    key: str,
    columns: Sequence[str],
    within: timedelta,
) -> DataFrame:
    """As-of join: add ``columns`` and the time of the key's latest event at or before each row.

    The added columns are null if that event is older than ``within`` or the row has a null key or
    timestamp. Timestamp ties resolve to the event with the greatest ``columns``. Both inputs are
    unioned into one timeline to avoid generating row-event pairs.
    """
    is_left_row = F.isnull("_event")
    latest_spec = {"_latest": (F.max, "_event")}

    def aggregate_by_timestamp(timeline: DataFrame) -> DataFrame:
        grouped = timeline.filter(F.isnotnull(left_time_col)).groupBy(
            key, left_time_col
        )
        return grouped.agg(
            F.max("_event").alias("_event"), F.bool_or(is_left_row).alias("_is_asked")
        )

    def match_latest_event(timeline: DataFrame, is_hot: bool) -> DataFrame:
        if not is_hot:
            return with_running_totals(
                timeline, [key], left_time_col, None, latest_spec
            ).filter(is_left_row)
        # Rows with equal timestamps would share a block, so match each timestamp once and join back.
        timestamps, block = deduplicate_and_choose_blocks(
            timeline,
            is_hot,
            [key],
            [left_time_col],
            time_block(left_time_col),
            aggregate_by_timestamp,
        )
        matches = with_running_totals(
            timestamps, [key], left_time_col, block, latest_spec
        ).filter("_is_asked")
        join_keys = [key, left_time_col]
        return join_lookup(
            timeline.filter(is_left_row),
            matches.select(*join_keys, "_latest"),
            join_keys,
            "left",
        )

    valid_events = events.filter(all_not_null(key, event_time_col)).select(
        key,
        F.col(event_time_col).alias(left_time_col),
        F.struct(event_time_col, *columns).alias("_event"),
    )
    is_within_tolerance = micros_between(
        f"_latest.{event_time_col}", left_time_col
    ) <= to_micros(within)
    matched_event = F.when(is_within_tolerance, F.col("_latest"))
    return apply_with_skew_split(
        union_all([left_df, valid_events]), key, match_latest_event
    ).select(
        *left_df.columns,
        *(matched_event[name].alias(name) for name in [*columns, event_time_col]),
    )


def top_n_rows(df: DataFrame, order_cols: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_cols``, with a 1-based ``position`` column.

    Each task computes a local top N, so only ``n`` rows per task are shuffled.
    """
    row_number = F.row_number().over(Window.orderBy(*order_cols))
    return df.orderBy(*order_cols).limit(n).withColumn("position", row_number)
