"""Measure how many late events the live metrics dropped, to identify what needs a backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.clock import HOUR, floor_time
from eventpulse.functions.columns import sum_or_zero
from eventpulse.operators.joins import union_all
from eventpulse.plans.metrics import ERROR_METRIC, ORDER_METRIC, Metric
from eventpulse.sources.recorded import EventStore, read_timeline
from eventpulse.sources.timeline import Timeline
from eventpulse.sources.warehouse import Warehouse
from eventpulse.streaming.monitor import start_monitor
from eventpulse.streaming.runner import run_available_now

# Metrics with exact counts, mapped to their count columns.
_COUNT_COLUMN_BY_METRIC = {ORDER_METRIC: "orders_count", ERROR_METRIC: "error_count"}


def reconcile_published_windows(
    metric: Metric, published: DataFrame, details: Timeline
) -> DataFrame:
    """Reconcile ``published`` windows with closed windows recomputed from ``details``, per hour.

    A window whose events all arrived too late was never published, and also counts as incomplete.
    """
    count = F.col(_COUNT_COLUMN_BY_METRIC[metric])
    closed_windows = metric.over(details.rows).filter(
        F.col("window_end") <= metric.last_closed_end(details)
    )
    window_counts = [
        published.select("window_start", count.alias("live")),
        closed_windows.select("window_start", count.alias("stored")),
    ]
    return (
        union_all(window_counts)
        .groupBy("window_start")
        .agg(sum_or_zero("live").alias("live"), sum_or_zero("stored").alias("stored"))
        .groupBy(
            F.lit(metric.table.name).alias("metric_table"),
            floor_time("window_start", HOUR).alias("hour_start"),
        )
        .agg(
            F.count("*").alias("windows"),
            F.count_if(F.col("live") < F.col("stored")).alias("short_windows"),
            F.sum("live").alias("published_count"),
            F.sum("stored").alias("true_count"),
        )
        .withColumn("completeness", F.try_divide("published_count", "true_count"))
    )


def metric_completeness(
    spark: SparkSession, data: EventStore, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute the hourly share of stored orders and errors included in the live metrics.

    ``data`` is the warehouse that the application writes to. If it is a data folder instead, the
    application is run on it first.
    """
    if not isinstance(data, Warehouse):
        data = run_available_now(start_monitor, spark, data, warehouse)
    return union_all(
        reconcile_published_windows(
            metric, data.read(metric.table), read_timeline(spark, data, metric.topic)
        )
        for metric in _COUNT_COLUMN_BY_METRIC
    )
