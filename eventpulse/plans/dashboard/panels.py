"""The four dashboard panels: order trend, recent alerts, latest orders and latest errors."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpulse.functions.clock import (
    MINUTE,
    format_time,
    format_datetime,
    timestamp_literal,
)
from eventpulse.functions.columns import all_not_null
from eventpulse.functions.money import format_money
from eventpulse.operators.ordered import top_n_rows
from eventpulse.plans.alerts import build_fatal_alerts
from eventpulse.plans.dashboard.tiles import truncate_to_utc_second
from eventpulse.plans.metrics import ORDER_METRIC
from eventpulse.sample_week import EVENTS_END
from eventpulse.sources.recorded import EventStore, read_timeline
from eventpulse.sources.topics import ERRORS, ORDERS

TREND_PERIOD = 30 * MINUTE
ALERT_PERIOD = 10 * MINUTE
ALERT_ROWS = 5
LATEST_ROWS = 10


def build_trend_panel(windows: DataFrame, now: datetime) -> DataFrame:
    """Return the last 30 minutes of order windows with non-null revenue, numbered oldest first.

    That period has 60 windows regardless of volume, so numbering them in a single task is safe.
    """
    return (
        windows.filter(
            F.col("window_start")
            >= timestamp_literal(truncate_to_utc_second(now) - TREND_PERIOD)
        )
        .filter(all_not_null("orders_count", "total_revenue"))
        .select(
            F.row_number().over(Window.orderBy("window_start")).alias("position"), "*"
        )
    )


def build_alert_panel(
    alerts: DataFrame, now: datetime, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Return the latest alerts of the last ten minutes; ties use ``tiebreakers``, then description."""
    recent = alerts.filter(
        F.col("alert_timestamp")
        >= timestamp_literal(truncate_to_utc_second(now) - ALERT_PERIOD)
    )
    return _newest(
        recent, "alert_timestamp", [*tiebreakers, "description"], ALERT_ROWS
    ).select(
        "position",
        "alert_type",
        "description",
        format_time("alert_timestamp").alias("alert_time"),
    )


def build_order_panel(orders: DataFrame) -> DataFrame:
    """Return the latest orders, with the total and timestamp formatted for display."""
    tiebreakers = ["order_id", "user_id", "status", "order_total"]
    return _newest(orders, "order_ts", tiebreakers, LATEST_ROWS).select(
        "position",
        "order_id",
        "user_id",
        "order_total",
        format_money("order_total").alias("total_text"),
        "status",
        format_datetime("order_ts").alias("order_time"),
    )


def build_error_panel(errors: DataFrame) -> DataFrame:
    """Return the latest errors of any severity, with their full messages."""
    display_columns = ["service_name", "severity", "error_message"]
    return _newest(
        errors, "error_ts", ["error_id", *display_columns], LATEST_ROWS
    ).select(
        "position", *display_columns, format_datetime("error_ts").alias("error_time")
    )


def _newest(
    df: DataFrame, time_column: str, tiebreakers: Sequence[str], limit: int
) -> DataFrame:
    """Return the latest ``limit`` rows. Tiebreakers keep the order stable between refreshes."""
    return top_n_rows(
        df, [F.desc_nulls_last(time_column), *map(F.asc_nulls_last, tiebreakers)], limit
    )


def order_trend(
    spark: SparkSession, data: EventStore, now: datetime = EVENTS_END
) -> DataFrame:
    """Return the trend of orders and revenue per closed window in the 30 minutes before ``now``."""
    since = truncate_to_utc_second(now) - TREND_PERIOD
    return build_trend_panel(
        ORDER_METRIC.newest_closed(read_timeline(spark, data, ORDERS), since), now
    )


def recent_alerts(
    spark: SparkSession, data: EventStore, now: datetime = EVENTS_END
) -> DataFrame:
    """Return the alert panel: the five latest fatal errors since ten minutes before ``now``."""
    errors = read_timeline(spark, data, ERRORS).since(
        timestamp_literal(truncate_to_utc_second(now) - ALERT_PERIOD)
    )
    return build_alert_panel(build_fatal_alerts(errors), now, ["error_id"])


def latest_orders(spark: SparkSession, data: EventStore) -> DataFrame:
    """Return the order panel: the ten latest stored orders."""
    return build_order_panel(
        read_timeline(spark, data, ORDERS).with_newest(LATEST_ROWS)
    )


def latest_errors(spark: SparkSession, data: EventStore) -> DataFrame:
    """Return the error panel: the ten latest stored errors."""
    return build_error_panel(
        read_timeline(spark, data, ERRORS).with_newest(LATEST_ROWS)
    )
