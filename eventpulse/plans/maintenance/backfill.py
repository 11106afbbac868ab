"""Backfill the metric tables from stored detail rows, including late-arriving events."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.clock import DAY, utc_date
from eventpulse.operators.windows import count_distinct_per_window
from eventpulse.plans.metrics import (
    ACTIVE_USER_METRIC,
    ERROR_METRIC,
    ORDER_METRIC,
    Metric,
)
from eventpulse.sources.recorded import (
    EventStore,
    read_events,
    read_period,
    read_timeline,
)
from eventpulse.sources.tables import WINDOW_COLUMNS, Table, by_day
from eventpulse.sources.timeline import Timeline
from eventpulse.sources.warehouse import Warehouse

EXACT_ACTIVE_USERS = Table(
    "active_users_exact",
    {**WINDOW_COLUMNS, "active_users": "BIGINT"},
    by_day("window_start"),
)


def exact_active_users(clicks: DataFrame) -> DataFrame:
    """Compute the exact distinct user count for each window of the active users metric."""
    window_spec = ACTIVE_USER_METRIC.windows
    return count_distinct_per_window(
        clicks, "click_ts", window_spec, "user_id", "active_users"
    )


def order_windows_backfill(
    spark: SparkSession,
    data: EventStore,
    warehouse: Warehouse | None = None,
    day: date | None = None,
) -> DataFrame:
    """Backfill ``orders_revenue_per_minute`` for one ``day`` or all days, including late orders."""
    return _backfill(ORDER_METRIC, data, warehouse or Warehouse.scratch(spark), day)


def error_windows_backfill(
    spark: SparkSession,
    data: EventStore,
    warehouse: Warehouse | None = None,
    day: date | None = None,
) -> DataFrame:
    """Backfill ``errors_per_minute`` for one ``day`` or all days, including late errors."""
    return _backfill(ERROR_METRIC, data, warehouse or Warehouse.scratch(spark), day)


def active_users_backfill(
    spark: SparkSession,
    data: EventStore,
    warehouse: Warehouse | None = None,
    day: date | None = None,
) -> DataFrame:
    """Upsert exact active user counts into ``active_users_exact`` for one ``day`` or all days.

    The windows match the streaming approximation, so the table can replace it or measure its error.
    """
    windows = recompute_windows(
        spark, data, ACTIVE_USER_METRIC, exact_active_users, day
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.upsert(EXACT_ACTIVE_USERS, windows, ["window_start"])
    return warehouse.read(EXACT_ACTIVE_USERS)


def recompute_windows(
    spark: SparkSession,
    data: EventStore,
    metric: Metric,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    day: date | None,
) -> DataFrame:
    """Recompute all windows, or those starting on ``day``, including any that end the next day."""
    if day is None:
        return aggregate_fn(read_events(spark, data, metric.topic))
    start = datetime.combine(day, time(), UTC)
    events = read_period(
        spark, data, metric.topic, start, start + DAY + metric.windows.length
    )
    return aggregate_fn(events).filter(utc_date("window_start") == day)


def upsert_windows(
    warehouse: Warehouse, metric: Metric, windows: DataFrame, events: Timeline
) -> None:
    """Upsert windows idempotently, preserving stored windows whose detail rows have expired.

    If a stream also writes the table, skip the windows that are still open based on ``events``.
    """
    if warehouse.is_streamed(metric.table):
        windows = windows.filter(F.col("window_end") <= metric.last_closed_end(events))
    warehouse.upsert(metric.table, windows, metric.table.key)


def _backfill(
    metric: Metric, data: EventStore, warehouse: Warehouse, day: date | None
) -> DataFrame:
    windows = recompute_windows(warehouse.spark, data, metric, metric.over, day)
    upsert_windows(
        warehouse, metric, windows, read_timeline(warehouse.spark, data, metric.topic)
    )
    return warehouse.read(metric.table)
