"""Per-minute anomaly detection against a 30-minute moving average and standard deviation."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.clock import (
    MINUTE,
    epoch_minute,
    time_bucket_index,
    time_bucket_start,
)
from eventpulse.functions.money import order_cents
from eventpulse.operators.baselines import deviates_from_baseline, with_baseline
from eventpulse.plans.alerts import stable_alert_id
from eventpulse.plans.reliability.services import count_errors_by_minute
from eventpulse.session import materialize
from eventpulse.sources.recorded import EventStore, read_events
from eventpulse.sources.tables import ALERTS
from eventpulse.sources.topics import ERRORS, ORDERS
from eventpulse.sources.warehouse import Warehouse

ANOMALY_ALERTS = replace(ALERTS, name="anomaly_alerts")

BASELINE_MINUTES = 30
THRESHOLD_STDDEVS = 3
# A minute is classified only if at least this many of its baseline minutes had an order.
MIN_TRADING_MINUTES = 10


def classify_revenue_minutes(orders: DataFrame) -> DataFrame:
    """Classify each minute's revenue as ``spike``, ``drop`` or ``normal``.

    Minutes without orders are included, up to the last order, because they can indicate a drop.
    """
    order_minute = F.col("traded")
    minute = F.col("minute")
    last_minute = orders.select(epoch_minute(F.max("order_ts"))).scalar()
    # An empty minute has a baseline only shortly after an order, so no calendar table is needed.
    revenue_by_minute = (
        orders.filter(F.isnotnull("order_ts"))
        .groupBy(time_bucket_index("order_ts", MINUTE).alias("traded"))
        .agg(F.sum(order_cents()).alias("takings"))
        .withColumn(
            "minute",
            F.explode(F.sequence(order_minute, order_minute + BASELINE_MINUTES)),
        )
        .groupBy(minute)
        .agg(F.sum(F.when(minute == order_minute, F.col("takings"))).alias("cents"))
        .filter(minute <= last_minute)
    )
    direction = F.when(F.col("scaled_excess") > 0, "spike").otherwise("drop")
    label = F.when(
        deviates_from_baseline(THRESHOLD_STDDEVS, BASELINE_MINUTES), direction
    ).otherwise("normal")
    return (
        with_baseline(revenue_by_minute, [], "cents", BASELINE_MINUTES)
        .filter(F.col("baseline_minutes") >= MIN_TRADING_MINUTES)
        .select(
            time_bucket_start(minute, MINUTE).alias("minute_start"),
            F.coalesce("cents", F.lit(0)).alias("revenue_cents"),
            "baseline_mean",
            "baseline_stddev",
            label.alias("verdict"),
        )
    )


def build_revenue_alerts(classified: DataFrame) -> DataFrame:
    """Build alerts for spikes and drops from :func:`classify_revenue_minutes`, valued in dollars."""
    label = F.col("verdict")
    return classified.filter(label != "normal").select(
        F.when(label == "spike", "REVENUE_SPIKE")
        .otherwise("REVENUE_DROP")
        .alias("alert_type"),
        F.format_string("Revenue %s against the half hour before", label).alias(
            "description"
        ),
        F.col("minute_start").alias("alert_timestamp"),
        (F.col("revenue_cents") / 100).alias("metric_value"),
    )


def build_error_spike_alerts(errors: DataFrame) -> DataFrame:
    """Build an alert for each minute in which a service's error count spikes above its baseline.

    The standard deviation is floored at 1, so a single error in a quiet service raises no alert.
    """
    counts = count_errors_by_minute(errors.filter(F.isnotnull("service_name")))
    z_score = (F.col("errors") - F.col("baseline_mean")) / F.greatest(
        "baseline_stddev", F.lit(1)
    )
    return (
        with_baseline(counts, ["service_name"], "errors", BASELINE_MINUTES)
        .filter(F.col("scaled_excess") > THRESHOLD_STDDEVS * BASELINE_MINUTES)
        .filter(deviates_from_baseline(THRESHOLD_STDDEVS, BASELINE_MINUTES))
        .select(
            "service_name",
            time_bucket_start("minute", MINUTE).alias("alert_timestamp"),
            F.lit("ERROR_SPIKE").alias("alert_type"),
            F.concat(F.lit("Error spike in service: "), "service_name").alias(
                "description"
            ),
            F.col("errors").cast("double").alias("metric_value"),
            "baseline_mean",
            z_score.alias("score"),
        )
    )


def insert_new_alerts(warehouse: Warehouse, alerts: DataFrame) -> None:
    """Append ``alerts`` to ``anomaly_alerts``, skipping those stored by an earlier run."""
    alerts_with_ids = alerts.withColumn("alert_id", stable_alert_id("description"))
    warehouse.append_missing(ANOMALY_ALERTS, alerts_with_ids, ["alert_id"])


def revenue_anomalies(
    spark: SparkSession, data: EventStore, warehouse: Warehouse | None = None
) -> DataFrame:
    """Classify each minute's revenue and store the spikes and drops as alerts.

    This detects checkout failures even when they log no errors.
    """
    classified = materialize(classify_revenue_minutes(read_events(spark, data, ORDERS)))
    insert_new_alerts(
        warehouse or Warehouse.scratch(spark), build_revenue_alerts(classified)
    )
    return classified


def error_spikes(
    spark: SparkSession, data: EventStore, warehouse: Warehouse | None = None
) -> DataFrame:
    """Detect per-minute spikes in each service's errors of any severity, and store alerts."""
    alerts = materialize(build_error_spike_alerts(read_events(spark, data, ERRORS)))
    insert_new_alerts(warehouse or Warehouse.scratch(spark), alerts)
    return alerts
