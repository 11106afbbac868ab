"""Incident analysis: impact on orders and how well alerts detect recorded incidents."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpulse.functions.clock import (
    MINUTE,
    floor_time,
    timestamp_literal,
    seconds_between,
    shift_time,
)
from eventpulse.functions.columns import all_not_null, sum_or_zero
from eventpulse.operators.joins import union_all
from eventpulse.operators.spans import aggregate_over_spans
from eventpulse.plans.alerts import is_fatal
from eventpulse.sample_week import EVENTS_END
from eventpulse.sources.recorded import EventStore, read_events, read_incidents
from eventpulse.sources.topics import ERRORS, ORDERS


def compute_order_impact(
    incidents: DataFrame, orders: DataFrame, now: datetime
) -> DataFrame:
    """Compare orders and revenue during each incident with the preceding period of equal length.

    Open incidents are treated as ending at ``now``. Overlapping incidents are evaluated separately.
    """
    start = F.col("started_at")
    end = F.coalesce("ended_at", timestamp_literal(now))
    baseline_start = F.timestamp_micros(2 * F.unix_micros(start) - F.unix_micros(end))
    stacked_spans = F.stack(
        F.lit(2), F.lit(True), start, end, F.lit(False), baseline_start, start
    )
    spans = incidents.select(
        "incident_id",
        "service_name",
        stacked_spans.alias("is_during", "span_start", "span_end"),
    )
    aggs = {
        "orders": (F.sum, F.isnotnull("order_id").cast("int")),
        "revenue": (F.sum, "order_total"),
    }
    is_during = F.col("is_during")
    return (
        aggregate_over_spans(orders, "order_ts", spans, aggs)
        .groupBy("incident_id", "service_name")
        .agg(
            sum_or_zero(F.when(is_during, F.col("orders"))).alias("orders_during"),
            sum_or_zero(F.when(~is_during, F.col("orders"))).alias("orders_before"),
            sum_or_zero(F.when(is_during, F.col("revenue"))).alias("revenue_during"),
            sum_or_zero(F.when(~is_during, F.col("revenue"))).alias("revenue_before"),
        )
        .withColumn("order_ratio", F.try_divide("orders_during", "orders_before"))
    )


def evaluate_alert_rule(errors: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compute precision, recall and mean time to detect for fatal-error alerts, per service.

    An alert is a true positive if it fires during an incident of the same service. Open incidents
    are treated as ongoing indefinitely.
    """
    alerts = errors.filter(is_fatal() & all_not_null("service_name", "error_ts"))
    after_last_alert = alerts.select(
        shift_time(floor_time(F.max("error_ts"), MINUTE), MINUTE)
    )
    bounded_incidents = incidents.filter(F.isnotnull("service_name")).withColumn(
        "span_end", F.coalesce("ended_at", after_last_alert.scalar())
    )
    aggs = {"hits": (F.sum, F.lit(1)), "first_hit": (F.min, "error_ts")}
    span_stats = aggregate_over_spans(
        alerts,
        "error_ts",
        _build_incident_spans(bounded_incidents),
        aggs,
        ["service_name"],
    )

    is_full_span = F.col("is_whole")
    time_to_detect = F.when(is_full_span, seconds_between("span_start", "first_hit"))
    alert_count = F.count("error_ts")
    true_positives = sum_or_zero(F.when(~is_full_span, F.col("hits")))
    incident_count = F.count_if(is_full_span)
    detected_count = F.count(time_to_detect)
    return (
        union_all([span_stats, alerts.select("service_name", "error_ts")])
        .groupBy("service_name")
        .agg(
            alert_count.alias("alert_count"),
            true_positives.alias("true_alerts"),
            incident_count.alias("incident_count"),
            detected_count.alias("detected"),
            F.try_divide(true_positives, alert_count).alias("alert_precision"),
            F.try_divide(detected_count, incident_count).alias("incident_recall"),
            F.avg(time_to_detect).alias("mean_detect_seconds"),
        )
    )


def _build_incident_spans(incidents: DataFrame) -> DataFrame:
    """Return each incident's full span and the part not covered by its service's earlier incidents.

    The first is used for detection. The second avoids double-counting alerts when incidents overlap.
    """
    preceding_window = (
        Window.partitionBy("service_name")
        .orderBy("started_at", "incident_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_from = F.greatest("started_at", F.max("span_end").over(preceding_window))
    stacked_starts = F.stack(
        F.lit(2), F.lit(True), "started_at", F.lit(False), "uncovered_from"
    )
    return incidents.withColumn("uncovered_from", uncovered_from).select(
        "service_name",
        "incident_id",
        "span_end",
        stacked_starts.alias("is_whole", "span_start"),
    )


def incident_order_impact(
    spark: SparkSession, data: EventStore, now: datetime = EVENTS_END
) -> DataFrame:
    """Report orders and revenue during each recorded incident against a pre-incident baseline."""
    return compute_order_impact(
        read_incidents(spark, data), read_events(spark, data, ORDERS), now
    )


def alert_rule_quality(spark: SparkSession, data: EventStore) -> DataFrame:
    """Evaluate the fatal-error alert rule against recorded incidents to measure false positives."""
    return evaluate_alert_rule(
        read_events(spark, data, ERRORS), read_incidents(spark, data)
    )
