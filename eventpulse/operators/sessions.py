"""Sessionization: a key starts a new session when the time between its events exceeds ``gap``.

Events in the same time slot of length ``gap`` always share a session. Each key can therefore be
pre-aggregated to the first and last timestamp per slot before the shuffle, so the window that
detects gaps processes one row per slot, even for hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventpulse.functions.clock import to_micros, micros_between, time_bucket_index
from eventpulse.operators.joins import join_lookup
from eventpulse.operators.totals import (
    AggregateSpecs,
    aggregate_inputs,
    merge_aggregates,
)


def aggregate_sessions(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    agg_specs: AggregateSpecs,
) -> DataFrame:
    """Return each session's ``session_no``, ``session_start``, ``session_end`` and aggregates."""
    agg_specs = {**_session_bound_aggregates(time_col), **agg_specs}
    slots = _sessionize_slots(
        _with_time_slot(events, time_col, gap), keys, gap, agg_specs
    )
    return slots.groupBy(*keys, "session_no").agg(*merge_aggregates(agg_specs))


def with_session_no(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    is_hot: bool = True,
) -> DataFrame:
    """Drop events with a null timestamp and add a 1-based ``session_no`` per key.

    Keys known not to be hot skip the slot aggregation and the join back to the events.
    """
    if not is_hot:
        return _sessionize_intervals(
            events.filter(F.isnotnull(time_col)), keys, time_col, time_col, gap
        )
    slotted_df = _with_time_slot(events, time_col, gap)
    slots = _sessionize_slots(
        slotted_df, keys, gap, _session_bound_aggregates(time_col)
    ).select(*keys, "_slot", "session_no")
    return join_lookup(slotted_df, slots, ["_slot", *keys]).drop("_slot")


def _session_bound_aggregates(time_col: str) -> AggregateSpecs:
    return {"session_start": (F.min, time_col), "session_end": (F.max, time_col)}


def _with_time_slot(events: DataFrame, time_col: str, gap: timedelta) -> DataFrame:
    return events.filter(F.isnotnull(time_col)).withColumn(
        "_slot", time_bucket_index(time_col, gap)
    )


def _sessionize_slots(
    slotted_df: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    agg_specs: AggregateSpecs,
) -> DataFrame:
    slots = (
        slotted_df.withColumns(aggregate_inputs(agg_specs))
        .groupBy(*keys, "_slot")
        .agg(*merge_aggregates(agg_specs))
    )
    return _sessionize_intervals(slots, keys, "session_start", "session_end", gap)


def _sessionize_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: timedelta,
) -> DataFrame:
    key_window = Window.partitionBy(*keys).orderBy(start_col)
    idle_micros = micros_between(F.lag(end_col).over(key_window), start_col)
    return (
        intervals.withColumn("_is_break", idle_micros > to_micros(gap))
        .withColumn(
            "session_no", (F.count_if("_is_break").over(key_window) + 1).cast("int")
        )
        .drop("_is_break")
    )
