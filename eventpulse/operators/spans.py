"""Range joins between timestamps and ``[span_start, span_end)`` spans, implemented as equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpulse.functions.clock import (
    DAY,
    MINUTE,
    floor_time,
    shift_time,
    time_bucket_index,
)
from eventpulse.operators.joins import join_lookup, union_all
from eventpulse.operators.totals import (
    AggregateSpecs,
    aggregate_inputs,
    merge_aggregates,
)


def join_points_to_spans(
    points: DataFrame, time_col: str, spans: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each span to the ``points`` with the same key whose ``time_col`` falls within it.

    ``points`` must have at most one row per key and minute, so a span matches at most 1,440 points
    for each day it overlaps.
    """
    days = F.sequence(
        time_bucket_index("span_start", DAY), time_bucket_index("span_end", DAY)
    )
    is_non_empty = F.col("span_start") < F.col("span_end")
    span_days = spans.filter(is_non_empty).withColumn("_day", F.explode(days))
    return (
        join_lookup(
            span_days,
            points.withColumn("_day", time_bucket_index(time_col, DAY)),
            [*keys, "_day"],
        )
        .filter(_is_in_span(time_col))
        .drop("_day")
    )


def aggregate_over_spans(
    events: DataFrame,
    time_col: str,
    spans: DataFrame,
    agg_specs: AggregateSpecs,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add aggregates of the same-key events within each span, or nulls if there are none.

    Spans must be distinct, but may overlap and have any length. Fully covered minutes are read
    from per-minute aggregates. Individual events are joined only for partial minutes at the span
    boundaries, which avoids duplicating an event for every span that covers it.
    """
    minute = F.col("_minute")
    start = F.col("span_start")
    end = F.col("span_end")
    is_full_minute = (minute >= start) & (shift_time(minute, MINUTE) <= end)
    valid_events = (
        events.filter(F.isnotnull(time_col))
        .withColumns(
            {"_time": F.col(time_col), "_minute": floor_time(time_col, MINUTE)}
        )
        .withColumns(aggregate_inputs(agg_specs))
        .select(*keys, "_time", "_minute", *agg_specs)
    )
    minute_totals = valid_events.groupBy(*keys, minute).agg(
        *merge_aggregates(agg_specs)
    )
    full_minutes = join_points_to_spans(minute_totals, "_minute", spans, keys).filter(
        is_full_minute
    )

    boundary_minutes = F.array_distinct(
        F.array(floor_time(start, MINUTE), floor_time(end, MINUTE))
    )
    partial_minutes = spans.withColumn("_minute", F.explode(boundary_minutes)).filter(
        (minute < end) & ~is_full_minute
    )
    boundary_events = join_lookup(
        valid_events, partial_minutes, [*keys, "_minute"]
    ).filter(_is_in_span("_time"))
    return (
        union_all([spans, full_minutes, boundary_events])
        .groupBy(*spans.columns)
        .agg(*merge_aggregates(agg_specs))
    )


def _is_in_span(time_col: str) -> Column:
    return (F.col(time_col) >= F.col("span_start")) & (
        F.col(time_col) < F.col("span_end")
    )
