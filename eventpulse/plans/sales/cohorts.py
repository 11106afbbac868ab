"""Buyer retention by first-order-date cohort."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpulse.functions.clock import timestamp_literal, utc_date
from eventpulse.functions.money import order_cents
from eventpulse.sources.recorded import EventStore, read_events
from eventpulse.sources.topics import ORDERS

# Excludes timestamps from reset clocks, which restart at 1970, 1980 or 2000.
_MIN_VALID_TIMESTAMP = datetime(2001, 1, 1, tzinfo=UTC)


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute retention for each cohort and day on which any of its members ordered.

    ``retention`` is the share of the cohort that ordered that day, and ``cents_per_member`` is the
    cumulative revenue per member. Each window partition has at most one row per day. Orders
    timestamped by a reset clock have no valid date and are excluded.
    """
    first_order_date = F.min("day").over(Window.partitionBy("user_id"))
    cohort_window = Window.partitionBy("cohort_date").orderBy("days_since")
    cohort_size = F.first("buyers").over(cohort_window)
    return (
        orders.filter(
            F.isnotnull("user_id")
            & (F.col("order_ts") >= timestamp_literal(_MIN_VALID_TIMESTAMP))
        )
        .groupBy("user_id", utc_date("order_ts").alias("day"))
        .agg(F.sum(order_cents()).alias("cents"))
        .withColumn("cohort_date", first_order_date)
        .groupBy("cohort_date", F.datediff("day", "cohort_date").alias("days_since"))
        .agg(F.count("*").alias("buyers"), F.sum("cents").alias("revenue_cents"))
        .withColumn("retention", F.col("buyers") / cohort_size)
        .withColumn(
            "cents_per_member", F.sum("revenue_cents").over(cohort_window) / cohort_size
        )
    )


def buyer_cohorts(spark: SparkSession, data: EventStore) -> DataFrame:
    """Report repeat purchases by cohort, to show whether a sale acquired returning customers."""
    return compute_cohort_retention(read_events(spark, data, ORDERS))
