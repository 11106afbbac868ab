"""Fulfilment time metrics that account for open orders.

Completed durations alone understate a slowdown, because the slowest orders are still in progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpulse.functions.clock import HOUR, to_micros, micros_between, seconds_between
from eventpulse.operators.joins import join_lookup
from eventpulse.operators.quantiles import compute_exact_distribution
from eventpulse.plans.orderdb.changes import (
    CANCELLED,
    CREATE,
    DELETED,
    DELIVERED,
    status_after,
)
from eventpulse.plans.orderdb.history import get_closed_versions, build_status_versions
from eventpulse.session import materialize
from eventpulse.sources.recorded import EventStore, read_changes


def find_overdue_orders(changes: DataFrame, percent: int = 95) -> DataFrame:
    """Return open orders whose time in status exceeds that status's ``percent``-th percentile.

    Time in status is measured up to the latest change in the feed. It is a lower bound for orders
    seen only in the snapshot. A null status is treated as a separate status.
    """
    versions = materialize(build_status_versions(changes))
    thresholds = compute_exact_distribution(
        get_closed_versions(versions), ["status"], "seconds", limit_seconds=percent
    )
    is_terminal = F.col("status").isin(DELIVERED, CANCELLED, DELETED).eqNullSafe(True)
    feed_end = changes.select(F.max("changed_at")).scalar()
    return (
        join_lookup(
            versions.filter(F.col("is_current") & ~is_terminal), thresholds, ["status"]
        )
        .withColumn("waiting_seconds", seconds_between("valid_from", feed_end))
        .filter(F.col("waiting_seconds") > F.col("limit_seconds"))
        .select("order_id", "status", "valid_from", "waiting_seconds", "limit_seconds")
    )


def estimate_delivery_curve(changes: DataFrame) -> DataFrame:
    """Estimate the cumulative share of orders delivered by the end of each hour (Aalen-Johansen).

    ``watched`` is the number at risk: the orders that reach a given age in hours. Cancellation and
    deletion are competing risks; only orders still open at the end of the feed are right-censored.
    The unpartitioned windows see one row per hour of age, so the feed's time span bounds their size.
    """
    changed_at = F.col("changed_at")
    status = status_after()
    lifecycles = changes.groupBy("order_id").agg(
        F.min(F.when(F.col("op") == CREATE, changed_at)).alias("created_at"),
        F.min(F.when(status == DELIVERED, changed_at)).alias("delivered_at"),
        F.min(F.when(status.isin(CANCELLED, DELETED), changed_at)).alias("dropped_at"),
    )
    feed_end = changes.select(F.max(changed_at)).scalar()
    ended_at = F.col("ended_at")
    counts_by_age = (
        lifecycles.withColumn(
            "ended_at", F.least("delivered_at", "dropped_at", feed_end)
        )
        .filter(ended_at >= F.col("created_at"))
        .groupBy(
            F.floor(micros_between("created_at", ended_at) / to_micros(HOUR)).alias(
                "age_hours"
            )
        )
        .agg(
            F.count("*").alias("ended"),
            F.count(F.least("delivered_at", "dropped_at")).alias("finished"),
            F.count_if(ended_at == F.col("delivered_at")).alias("delivered"),
        )
    )
    age_window = Window.orderBy("age_hours")
    at_risk = F.col("watched")
    survival = F.product(1 - F.col("finished") / at_risk)
    prior_survival = survival.over(
        age_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    delivered_share = F.sum(F.col("still_open") * F.col("delivered") / at_risk).over(
        age_window
    )
    return (
        counts_by_age.withColumn(
            "watched", F.sum("ended").over(Window.orderBy(F.desc("age_hours")))
        )
        .withColumn("still_open", F.coalesce(prior_survival, F.lit(1)))
        .select(
            "age_hours",
            "watched",
            "delivered",
            delivered_share.alias("delivered_share"),
        )
    )


def overdue_orders(
    spark: SparkSession, data: EventStore, percent: int = 95
) -> DataFrame:
    """Report open orders that are stuck in a status, for warehouse staff to follow up."""
    return find_overdue_orders(read_changes(spark, data), percent)


def delivery_time_curve(spark: SparkSession, data: EventStore) -> DataFrame:
    """Report the probability of delivery within N hours, to inform promised delivery times."""
    return estimate_delivery_curve(read_changes(spark, data))
