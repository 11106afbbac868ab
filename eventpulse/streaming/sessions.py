"""Streaming sessionization of clicks and orders: one row per session, after an inactivity gap.

A user's events in the same gap-sized time bucket always belong to one session, so each batch is
pre-aggregated into a partial session per user and bucket. Even a continuously active user therefore
adds only a few rows per batch.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpulse.functions.clock import to_micros, time_bucket_index
from eventpulse.functions.columns import all_not_null, sum_or_zero
from eventpulse.operators.joins import union_all
from eventpulse.plans.metrics import (
    ACTIVE_USER_METRIC,
    ORDER_METRIC,
    get_watermark_delays,
)
from eventpulse.plans.traffic.visits import VISIT_GAP
from eventpulse.session import cached
from eventpulse.sources.tables import Table, by_day
from eventpulse.sources.topics import CLICKS, ORDERS
from eventpulse.sources.warehouse import Warehouse
from eventpulse.streaming.runner import StreamRunner, run_available_now
from eventpulse.streaming.waiting import WatermarkBuffer

_MEASURE_COLUMNS = {
    "click_count": "BIGINT",
    "order_rows": "BIGINT",
    "revenue": "DOUBLE",
}
LIVE_SESSIONS = Table(
    "live_sessions",
    {
        "user_id": "STRING",
        "session_start": "TIMESTAMP",
        "session_end": "TIMESTAMP",
        **_MEASURE_COLUMNS,
    },
    by_day("session_end"),
)
PENDING_SESSIONS = WatermarkBuffer(
    "open_stretches",
    LIVE_SESSIONS.columns,
    get_watermark_delays(ACTIVE_USER_METRIC, ORDER_METRIC),
)


def aggregate_partial_sessions(events: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate clicks and orders per user and time bucket. Expects non-null users and times."""
    event_time = F.coalesce("click_ts", "order_ts")
    return (
        events.groupBy("user_id", time_bucket_index(event_time, gap).alias("slot"))
        .agg(
            F.min(event_time).alias("session_start"),
            F.max(event_time).alias("session_end"),
            F.count("click_ts").alias("click_count"),
            F.count("order_ts").alias("order_rows"),
            sum_or_zero("order_total").alias("revenue"),
        )
        .withColumn("due", _session_expiry_micros(F.col("session_end"), gap))
    )


def _session_expiry_micros(last_event_time: Column, gap: timedelta) -> Column:
    return F.unix_micros(last_event_time) + to_micros(gap)


def merge_due_sessions(partials: DataFrame, is_due: Column) -> DataFrame:
    """Merge each session's due partial aggregates into one row that spans the whole session.

    If the merged row is also due, the session is complete. Otherwise the row replaces those
    partial aggregates in the buffer.
    """
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    max_prior_expiry = F.max("due").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partials.join(partials.filter(is_due).select("user_id"), "user_id", "left_semi")
        .withColumn("is_break", F.unix_micros("session_start") > max_prior_expiry)
        .withColumn("visit_no", F.count_if("is_break").over(user_window))
        .groupBy("user_id", "visit_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(
                F.sum(F.when(is_due, F.col(name))).alias(name)
                for name in _MEASURE_COLUMNS
            ),
            F.max("due").alias("due"),
        )
        .filter(F.isnotnull("click_count"))
    )


def write_sessions(
    warehouse: Warehouse, events: DataFrame, batch_no: int, gap: timedelta
) -> None:
    """Write the sessions that expire in this batch.

    A session expires once the watermark of both topics is ``gap`` past its last event. Events that
    arrive ``gap`` or more behind the previous watermark are dropped as late.
    """
    with cached(events) as batch_df:
        buffer = PENDING_SESSIONS.turn(warehouse, batch_no, batch_df)
        is_on_time = (
            _session_expiry_micros(F.coalesce("click_ts", "order_ts"), gap)
            > buffer.before
        )
        new_partials = aggregate_partial_sessions(batch_df.filter(is_on_time), gap)
        with cached(
            merge_due_sessions(
                union_all([buffer.waiting(), new_partials]), buffer.falls_due()
            )
        ) as merged:
            closed_sessions = merged.filter(buffer.falls_due())
            key_cols = ["user_id", "session_start"]
            batch_filter = F.col("session_end") > F.timestamp_micros(
                F.lit(buffer.before - to_micros(gap))
            )
            warehouse.append_missing(
                LIVE_SESSIONS, closed_sessions, key_cols, among=batch_filter
            )
            buffer.leave(union_all([new_partials, merged]))


def start_live_sessions(runner: StreamRunner, gap: timedelta = VISIT_GAP) -> None:
    """Append each completed session, with its revenue, to ``live_sessions``."""
    clicks = runner.events(CLICKS, LIVE_SESSIONS, only=["user_id"]).select(
        "user_id", "click_ts"
    )
    orders = runner.events(ORDERS, LIVE_SESSIONS).select(
        "user_id", "order_ts", "order_total"
    )
    is_valid = all_not_null("user_id", F.coalesce("click_ts", "order_ts"))
    events = union_all([clicks, orders]).filter(is_valid)
    runner.each_batch(LIVE_SESSIONS, events, partial(write_sessions, gap=gap))


def live_sessions_stream(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream completed sessions with their click count, order count and revenue.

    Conversion and revenue are available about half an hour after a session ends, not the next day.
    """
    return run_available_now(start_live_sessions, spark, data, warehouse).read(
        LIVE_SESSIONS
    )
