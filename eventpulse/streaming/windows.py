"""Metric streams: each sliding window is appended once, when the watermark closes it.

Lateness is evaluated per window: a late event still counts in any of its windows that are open.
Partial aggregation runs in each task, so the shuffle and state hold windows rather than events.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.operators.joins import union_all
from eventpulse.operators.windows import aggregate_sliding_windows
from eventpulse.plans.metrics import (
    ACTIVE_USER_METRIC,
    ERROR_METRIC,
    ORDER_METRIC,
    Metric,
    get_watermark_delays,
)
from eventpulse.session import cached
from eventpulse.sources.tables import WINDOW_COLUMNS, Table, by_day
from eventpulse.sources.topics import ERRORS, ORDERS
from eventpulse.sources.warehouse import Warehouse
from eventpulse.streaming.runner import StreamRunner, run_available_now
from eventpulse.streaming.waiting import WatermarkBuffer

ERROR_RATES = Table(
    "errors_per_order",
    {
        **WINDOW_COLUMNS,
        "orders_count": "BIGINT",
        "error_count": "BIGINT",
        "errors_per_order": "DOUBLE",
    },
    by_day("window_start"),
)
_COUNT_COLUMNS = {"orders_count": "order_id", "error_count": "error_id"}
PENDING_ERROR_RATES = WatermarkBuffer(
    "open_error_rates",
    {**WINDOW_COLUMNS, **dict.fromkeys(_COUNT_COLUMNS, "BIGINT")},
    get_watermark_delays(ORDER_METRIC, ERROR_METRIC),
)


def write_error_rates(warehouse: Warehouse, events: DataFrame, batch_no: int) -> None:
    """Write errors per order (null if no orders) for windows behind both topics' watermarks.

    The slower topic closes the windows, so a lagging topic delays the rate but can't distort it.
    """
    aggregations = [
        F.count(id_col).alias(name) for name, id_col in _COUNT_COLUMNS.items()
    ]
    aggregations += [
        F.max(ts_col).alias(ts_col) for ts_col in PENDING_ERROR_RATES.delays
    ]
    timestamped = events.withColumn("event_ts", F.coalesce(*PENDING_ERROR_RATES.delays))
    counts = aggregate_sliding_windows(
        timestamped, "event_ts", ORDER_METRIC.windows, aggregations
    )
    with cached(counts.withColumn("due", F.unix_micros("window_end"))) as batch_counts:
        batch_state = PENDING_ERROR_RATES.turn(warehouse, batch_no, batch_counts)
        closed_windows = (
            union_all([batch_state.waiting(until=batch_state.now), batch_counts])
            .filter(batch_state.falls_due())
            .groupBy(*WINDOW_COLUMNS)
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
            .withColumn("errors_per_order", F.try_divide("error_count", "orders_count"))
        )
        warehouse.append_missing(ERROR_RATES, closed_windows, ["window_start"])
        batch_state.leave(batch_counts)


def start_metric(runner: StreamRunner, metric: Metric) -> None:
    """Start a stream that appends the closed windows of ``metric`` to its table."""
    events = runner.events(metric.topic, metric.table, only=metric.fields)
    runner.append(metric.table, metric.over(events))


def start_error_rates(runner: StreamRunner) -> None:
    """Start a stream that appends errors per order once both topics' watermarks pass a window."""
    orders = runner.events(ORDERS, ERROR_RATES, only=["order_id"]).select(
        "order_id", "order_ts"
    )
    errors = runner.events(ERRORS, ERROR_RATES, only=["error_id"]).select(
        "error_id", "error_ts"
    )
    runner.each_batch(ERROR_RATES, union_all([orders, errors]), write_error_rates)


def order_windows_stream(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream order counts and revenue, including cancelled orders, per one-minute sliding window.

    Windows slide every 30 seconds and are written two minutes of event time after they end. The
    order and revenue tiles and the trend chart read this table.
    """
    return _compute_closed_windows(ORDER_METRIC, spark, data, warehouse)


def active_users_stream(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the approximate distinct user count per five-minute sliding window.

    Windows slide every minute and are written six minutes of event time after they end. The state
    per window is one small sketch with 5% standard error, regardless of the number of users.
    """
    return _compute_closed_windows(ACTIVE_USER_METRIC, spark, data, warehouse)


def error_windows_stream(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the error tile's counts by service and severity per one-minute sliding window."""
    return _compute_closed_windows(ERROR_METRIC, spark, data, warehouse)


def error_rate_stream(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream errors per order per one-minute sliding window, to distinguish faults from load."""
    return run_available_now(start_error_rates, spark, data, warehouse).read(
        ERROR_RATES
    )


def _compute_closed_windows(
    metric: Metric, spark: SparkSession, data: str, warehouse: Warehouse | None
) -> DataFrame:
    return run_available_now(
        partial(start_metric, metric=metric), spark, data, warehouse
    ).read(metric.table)
