"""Compute the four KPI tiles from the metric tables and report the freshness of those tables.

The order, revenue and error tiles sum sliding windows with 50% overlap, so an event can be counted
twice. They are activity indicators; see :mod:`eventpulse.plans.dashboard.exact` for exact values.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.clock import (
    MINUTE,
    as_utc,
    format_datetime,
    timestamp_literal,
    seconds_between,
)
from eventpulse.functions.money import format_money
from eventpulse.operators.joins import cross_join_single_rows, union_all
from eventpulse.plans.metrics import (
    ACTIVE_USER_METRIC,
    ERROR_METRIC,
    METRICS,
    ORDER_METRIC,
    Metric,
)
from eventpulse.sample_week import EVENTS_END
from eventpulse.sources.recorded import EventStore, read_timeline
from eventpulse.sources.topics import CLICKS

TILE_PERIOD = 5 * MINUTE


def truncate_to_utc_second(now: datetime) -> datetime:
    """Convert ``now`` to UTC and truncate it to whole seconds."""
    return as_utc(now).replace(microsecond=0)


def get_tile_cutoff(now: datetime) -> datetime:
    """Return the exclusive lower bound on ``window_end`` for the windows included in a tile."""
    return truncate_to_utc_second(now) - TILE_PERIOD


def build_order_tile(windows: DataFrame, now: datetime) -> DataFrame:
    """Sum the orders in recent windows and include the formatted latest window end."""
    return _build_sum_tile(
        windows, "orders_count", "current_orders", now, _format_latest_window_end()
    )


def build_error_tile(windows: DataFrame, now: datetime) -> DataFrame:
    """Sum all services' errors in recent windows and include the formatted latest window end."""
    return _build_sum_tile(
        windows, "error_count", "current_errors", now, _format_latest_window_end()
    )


def build_revenue_tile(windows: DataFrame, now: datetime) -> DataFrame:
    """Sum the revenue in recent windows, returning both the numeric and formatted values."""
    tile = _build_sum_tile(windows, "total_revenue", "current_revenue", now)
    return tile.withColumn("revenue_text", format_money("current_revenue"))


def build_user_tile(windows: DataFrame) -> DataFrame:
    """Return the active user count of the latest window regardless of age, or 0 if none exists."""
    active_users = F.coalesce(F.max_by("active_users_approx", "window_end"), F.lit(0))
    return windows.agg(
        F.max("window_end").alias("window_end"), active_users.alias("current_users")
    )


def compute_tile_metrics(
    order_windows: DataFrame,
    user_windows: DataFrame,
    error_windows: DataFrame,
    now: datetime,
) -> DataFrame:
    """Aggregate the tile metrics into one row. A raw sum is null if there is no recent window."""
    orders = order_windows.agg(
        _recent_sum("orders_count", now).alias("raw_orders"),
        _recent_sum("total_revenue", now).alias("raw_revenue"),
        F.max("window_end").alias("latest_order_window"),
    )
    errors = error_windows.agg(
        _recent_sum("error_count", now).alias("raw_errors"),
        F.max("window_end").alias("latest_error_window"),
    )
    time_columns = {
        "now": timestamp_literal(truncate_to_utc_second(now)),
        "threshold": timestamp_literal(get_tile_cutoff(now)),
    }
    return cross_join_single_rows(
        [orders, build_user_tile(user_windows), errors]
    ).withColumns(time_columns)


def select_tile_values(tile_metrics: DataFrame) -> DataFrame:
    """Select the four tile values and the latest window end times as a single row."""
    return tile_metrics.select(
        "threshold",
        F.zeroifnull("raw_orders").alias("current_orders"),
        F.zeroifnull("raw_revenue").alias("current_revenue"),
        "current_users",
        F.zeroifnull("raw_errors").alias("current_errors"),
        "latest_order_window",
        "latest_error_window",
    )


def format_tiles(tile_metrics: DataFrame) -> DataFrame:
    """Format each tile for display. Captions distinguish a stalled stream from a true zero."""

    def build_tile(label: str, value: Column, caption: Column) -> Column:
        fields = {"label": F.lit(label), "value_text": value, "caption": caption}
        return F.struct(
            *(column.cast("string").alias(name) for name, column in fields.items())
        )

    def format_caption(raw_sum: Column, window_end_column: str) -> Column:
        return F.format_string(
            "Raw Sum: %s | Latest Win End: %s | Threshold: >%s",
            F.coalesce(raw_sum.cast("string"), F.lit("NULL")),
            _format_window_end(F.col(window_end_column)),
            format_datetime("threshold"),
        )

    orders, revenue, errors = map(F.col, ("raw_orders", "raw_revenue", "raw_errors"))
    revenue_caption = format_caption(F.format_number(revenue, 2), "latest_order_window")
    tiles = F.array(
        build_tile(
            "Orders (/5min)",
            F.zeroifnull(orders),
            format_caption(orders, "latest_order_window"),
        ),
        build_tile(
            "Revenue (/5min)", format_money(F.zeroifnull(revenue)), revenue_caption
        ),
        build_tile("Active Users (5min window)", F.col("current_users"), F.lit(None)),
        build_tile(
            "Errors (/5min)",
            F.zeroifnull(errors),
            format_caption(errors, "latest_error_window"),
        ),
    )
    last_updated = F.concat(format_datetime("now"), F.lit(" UTC"))
    return tile_metrics.select(last_updated.alias("last_updated"), F.inline(tiles))


def _build_sum_tile(
    windows: DataFrame,
    measure: str,
    output_column: str,
    now: datetime,
    *extra_aggs: Column,
) -> DataFrame:
    """Sum ``measure`` over recent windows. ``raw_sum`` is null, not 0, if the stream has stalled."""
    return windows.agg(
        timestamp_literal(get_tile_cutoff(now)).alias("threshold"),
        _recent_sum(measure, now).alias("raw_sum"),
        _recent_sum_or_zero(measure, now).alias(output_column),
        *extra_aggs,
    )


def _recent_sum(measure: str, now: datetime) -> Column:
    return F.sum(
        F.when(
            F.col("window_end") > timestamp_literal(get_tile_cutoff(now)),
            F.col(measure),
        )
    )


def _recent_sum_or_zero(measure: str, now: datetime) -> Column:
    return F.coalesce(_recent_sum(measure, now), F.lit(0))


def _format_latest_window_end() -> Column:
    return _format_window_end(F.max("window_end")).alias("latest_window_end")


def _format_window_end(window_end: Column) -> Column:
    return F.coalesce(format_datetime(window_end), F.lit("N/A"))


def kpi_orders(
    spark: SparkSession, data: EventStore, now: datetime = EVENTS_END
) -> DataFrame:
    """Recompute the order tile at ``now`` from the closed windows of the stored orders."""
    return build_order_tile(_read_tile_windows(spark, data, ORDER_METRIC, now), now)


def kpi_revenue(
    spark: SparkSession, data: EventStore, now: datetime = EVENTS_END
) -> DataFrame:
    """Recompute the revenue tile at ``now`` from the closed windows of the stored orders."""
    return build_revenue_tile(_read_tile_windows(spark, data, ORDER_METRIC, now), now)


def kpi_errors(
    spark: SparkSession, data: EventStore, now: datetime = EVENTS_END
) -> DataFrame:
    """Recompute the error tile at ``now`` from the closed windows of the stored errors."""
    return build_error_tile(_read_tile_windows(spark, data, ERROR_METRIC, now), now)


def kpi_active_users(spark: SparkSession, data: EventStore) -> DataFrame:
    """Recompute the active users tile from the latest closed window of the stored clicks."""
    return build_user_tile(
        ACTIVE_USER_METRIC.newest_closed(read_timeline(spark, data, CLICKS))
    )


def metrics_freshness(
    spark: SparkSession, data: EventStore, now: datetime = EVENTS_END
) -> DataFrame:
    """Report each metric table's lag behind ``now`` and its number of open windows.

    Windows stay open for late events, so a tile always lags by a few minutes. A lag well above the
    watermark delay indicates a stalled stream.
    """
    window_progress = union_all(
        metric.frontier(read_timeline(spark, data, metric.topic)).select(
            F.lit(metric.table.name).alias("metric_table"), "*"
        )
        for metric in METRICS
    )
    lag_seconds = seconds_between(
        "latest_window_end", timestamp_literal(truncate_to_utc_second(now))
    )
    return window_progress.withColumn("stale_seconds", lag_seconds.cast("bigint"))


def _read_tile_windows(
    spark: SparkSession, data: EventStore, metric: Metric, now: datetime
) -> DataFrame:
    return metric.newest_closed(
        read_timeline(spark, data, metric.topic), get_tile_cutoff(now)
    )
