"""Refresh the dashboard from the tables written by the streaming application."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.clock import MINUTE, timestamp_literal
from eventpulse.functions.columns import sum_or_zero
from eventpulse.operators.joins import cross_join_single_rows, union_all
from eventpulse.plans.anomalies.moving import ANOMALY_ALERTS
from eventpulse.plans.dashboard import panels
from eventpulse.plans.dashboard.tiles import (
    TILE_PERIOD,
    select_tile_values,
    compute_tile_metrics,
    format_tiles,
    truncate_to_utc_second,
)
from eventpulse.plans.maintenance.merges import MERGED_ALERTS
from eventpulse.plans.metrics import METRICS
from eventpulse.sample_week import MESSAGES_END
from eventpulse.sources.tables import ALERTS, ERRORS_PROCESSED, ORDERS_PROCESSED, Table
from eventpulse.sources.timeline import Timeline
from eventpulse.sources.warehouse import Warehouse
from eventpulse.streaming.monitor import start_monitor
from eventpulse.streaming.runner import run_available_now


@dataclass(frozen=True)
class Dashboard:
    """Dashboard snapshot made of small DataFrames that share the same as-of time."""

    readings: DataFrame
    trend: DataFrame
    alerts: DataFrame
    orders: DataFrame
    errors: DataFrame

    @property
    def tiles(self) -> DataFrame:
        """Numeric values of the four tiles, as a single row."""
        return select_tile_values(self.readings)

    @property
    def captions(self) -> DataFrame:
        """Formatted values of the four tiles, with their captions and the refresh time."""
        return format_tiles(self.readings)

    def screen(self) -> dict[str, DataFrame]:
        """Return the DataFrames to display, keyed by section heading."""
        return {
            "Tiles": self.captions,
            "Order trend": self.trend,
            "Recent alerts": self.alerts,
            "Latest orders": self.orders,
            "Latest errors": self.errors,
        }

    def summary(self) -> DataFrame:
        """Return a single row with the tile values and each panel's row count."""
        panels_by_alias = {
            "trend_rows": self.trend,
            "alert_rows": self.alerts,
            "order_rows": self.orders,
            "error_rows": self.errors,
        }
        counts = (
            panel.agg(F.count("*").alias(name))
            for name, panel in panels_by_alias.items()
        )
        return cross_join_single_rows([self.tiles, *counts])


def refresh_dashboard(warehouse: Warehouse, now: datetime | None = None) -> Dashboard:
    """Build the dashboard from the catalog as of ``now``, which defaults to the current time.

    With live traffic this reads only the last few minutes of data, regardless of table size.
    """
    now = truncate_to_utc_second(now or datetime.now(UTC))
    read_specs = [
        (metric.table, timestamp_literal(now - panels.TREND_PERIOD), 1)
        for metric in METRICS
    ]
    for table in (ORDERS_PROCESSED, ERRORS_PROCESSED):
        read_specs.append(
            (table, timestamp_literal(now - TILE_PERIOD), panels.LATEST_ROWS)
        )
    order_windows, user_windows, error_windows, orders, errors = _read_recent_rows(
        warehouse, read_specs
    )
    return Dashboard(
        readings=compute_tile_metrics(order_windows, user_windows, error_windows, now),
        trend=panels.build_trend_panel(order_windows, now),
        alerts=panels.build_alert_panel(
            _read_alerts(warehouse, timestamp_literal(now - panels.ALERT_PERIOD)), now
        ),
        orders=panels.build_order_panel(orders),
        errors=panels.build_error_panel(errors),
    )


def _read_recent_rows(
    warehouse: Warehouse, read_specs: list[tuple[Table, Column, int]]
) -> list[DataFrame]:
    """Read the rows from ``start`` onward for each ``(table, start, min_rows)``.

    A single small job finds the tables with too few recent rows. Only those are scanned backward,
    day by day, to include their latest ``min_rows`` rows.
    """
    timeline_specs = [
        (Timeline.of(warehouse, table), start, min_rows)
        for table, start, min_rows in read_specs
    ]
    recent_dfs = [timeline.since(start) for timeline, start, _ in timeline_specs]
    probes = union_all(
        recent_dfs[index].select(F.lit(index).alias("number")).limit(min_rows)
        for index, (_, _, min_rows) in enumerate(timeline_specs)
    )
    probe_indices = [index for (index,) in probes.collect()]
    return [
        (
            recent_dfs[index]
            if probe_indices.count(index) == min_rows
            else timeline.with_newest(min_rows)
        )
        for index, (timeline, _, min_rows) in enumerate(timeline_specs)
    ]


def _read_alerts(warehouse: Warehouse, start: Column) -> DataFrame:
    """Read the streamed alerts plus those raised only by a backfill or an anomaly job."""

    def read_recent_alerts(table: Table) -> DataFrame:
        recent_alerts = Timeline.of(warehouse, table).since(start)
        return recent_alerts.select("alert_type", "description", "alert_timestamp")

    streamed_alerts = read_recent_alerts(ALERTS)
    extra_tables = filter(warehouse.has, (MERGED_ALERTS, ANOMALY_ALERTS))
    return union_all(
        [
            streamed_alerts,
            *(
                read_recent_alerts(table).exceptAll(streamed_alerts)
                for table in extra_tables
            ),
        ]
    )


def build_metric_overview(
    warehouse: Warehouse, now: datetime | None = None
) -> DataFrame:
    """Return metric table row counts, totals and tile values to compare before and after a repair."""
    orders, users, errors = (warehouse.read(metric.table) for metric in METRICS)
    row_count = F.count("*")
    totals = [
        orders.agg(
            row_count.alias("order_windows"),
            sum_or_zero("orders_count").alias("all_orders"),
            sum_or_zero("total_revenue").alias("all_revenue"),
        ),
        users.agg(row_count.alias("user_windows")),
        errors.agg(
            row_count.alias("error_groups"),
            sum_or_zero("error_count").alias("all_errors"),
        ),
    ]
    return cross_join_single_rows(
        [*totals, refresh_dashboard(warehouse, now).tiles]
    ).select(
        *("order_windows", "user_windows", "error_groups"),
        *("all_orders", "all_revenue", "all_errors"),
        *("current_orders", "current_revenue", "current_errors"),
    )


def dashboard_refresh(
    spark: SparkSession,
    data: str,
    warehouse: Warehouse | None = None,
    now: datetime = MESSAGES_END,
) -> DataFrame:
    """Run the application on a data directory, then summarize one dashboard refresh at ``now``.

    This runs end to end, from topics to dashboard, so it also serves as a deployment smoke test.
    """
    return refresh_dashboard(
        run_available_now(start_monitor, spark, data, warehouse), now
    ).summary()


def dashboard_captions(
    spark: SparkSession,
    data: str,
    warehouse: Warehouse | None = None,
    now: datetime = MESSAGES_END,
) -> DataFrame:
    """Run the application, then return the captioned tiles at ``now`` and after ten idle minutes.

    A tile shows 0 for both a true zero and missing data; the raw sum in its caption is NULL only
    when data is missing.
    """
    warehouse = run_available_now(start_monitor, spark, data, warehouse)
    formatted_tiles = union_all(
        refresh_dashboard(warehouse, as_of).captions
        for as_of in (now, now + 10 * MINUTE)
    )
    return formatted_tiles.filter(F.isnotnull("caption"))
