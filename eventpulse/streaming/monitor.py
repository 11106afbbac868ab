"""The monitoring application: reads three topics and writes seven tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.operators.joins import union_all
from eventpulse.plans.metrics import METRICS
from eventpulse.sources import tables
from eventpulse.sources.topics import TOPICS
from eventpulse.sources.warehouse import Warehouse
from eventpulse.streaming.alerts import start_alerts
from eventpulse.streaming.ingest import start_details
from eventpulse.streaming.progress import ProgressLog, summarize_progress_by_run
from eventpulse.streaming.runner import StreamRunner, run_available_now
from eventpulse.streaming.windows import start_metric

# (table, timestamp column, optional measure column to sum)
_MONITORED_TABLES = (
    (tables.ORDERS_PROCESSED, "order_ts", "order_total"),
    (tables.CLICKS_PROCESSED, "click_ts", None),
    (tables.ERRORS_PROCESSED, "error_ts", None),
    (tables.ORDER_WINDOWS, "window_end", "total_revenue"),
    (tables.ACTIVE_USER_WINDOWS, "window_end", None),
    (tables.ERROR_WINDOWS, "window_end", "error_count"),
    (tables.ALERTS, "alert_timestamp", "metric_value"),
)


def start_monitor(runner: StreamRunner) -> None:
    """Start the three detail streams, the three metric streams and the alert stream.

    Each stream reads its topic independently and has its own checkpoint, so a slow metric never
    blocks an alert, and one table can be rebuilt without affecting the others.
    """
    for metric in METRICS:
        start_metric(runner, metric)
    for topic in TOPICS:
        start_details(runner, topic)
    start_alerts(runner)


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count, time range and measure total of each monitored table."""
    return union_all(
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(time_col).alias("first_ts"),
            F.max(time_col).alias("last_ts"),
            (F.sum(measure_col) if measure_col else F.lit(None))
            .cast("double")
            .alias("total"),
        )
        for table, time_col, measure_col in _MONITORED_TABLES
    )


def monitor_app(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the whole application over a data folder and summarize its seven tables.

    Given the warehouse of an earlier run, every stream resumes from its checkpoint: open windows
    keep their state, and no detail row or alert is lost or duplicated.
    """
    return summarize_tables(run_available_now(start_monitor, spark, data, warehouse))


def stream_progress_report(
    spark: SparkSession, data: str | Warehouse, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report input count, processing rate and open windows per stream and run, to find bottlenecks.

    If ``data`` is a warehouse, only its progress table is read. If it is a data folder, the
    application runs first with progress logging enabled.
    """

    def start_with_progress_log(runner: StreamRunner) -> None:
        runner.progress = ProgressLog(runner.warehouse)
        start_monitor(runner)

    is_warehouse = isinstance(data, Warehouse)
    return summarize_progress_by_run(
        data
        if is_warehouse
        else run_available_now(start_with_progress_log, spark, data, warehouse)
    )
