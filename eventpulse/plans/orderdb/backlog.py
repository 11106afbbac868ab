"""Compute the order count and value per status at the end of each hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpulse.functions.clock import HOUR, floor_time, shift_time
from eventpulse.functions.money import order_cents
from eventpulse.operators.spans import join_points_to_spans
from eventpulse.plans.orderdb.changes import state_after
from eventpulse.sources.recorded import EventStore, read_changes


def compute_hourly_backlog(changes: DataFrame) -> DataFrame:
    """Return order count and value in cents per status at the end (``as_of``) of each changed hour.

    To avoid one row per order per hour, an order emits a positive delta when it enters a status and
    a negative delta when it leaves. The backlog is the running total of those deltas.
    """
    bucketed_changes = changes.withColumn(
        "as_of", shift_time(floor_time("changed_at", HOUR), HOUR)
    )
    snapshot_times = bucketed_changes.select("as_of").distinct()
    default_span_end = snapshot_times.select(shift_time(F.max("as_of"), HOUR)).scalar()
    status_window = Window.partitionBy("status").orderBy("as_of")
    sign = F.col("sign")
    running_totals = (
        _compute_status_deltas(bucketed_changes)
        .groupBy("status", "as_of")
        .agg(
            F.sum(sign).alias("moved_orders"),
            F.sum(sign * F.col("cents")).alias("moved_cents"),
        )
        .select(
            "status",
            F.sum("moved_orders").over(status_window).alias("orders"),
            F.sum("moved_cents").over(status_window).alias("value_cents"),
            F.col("as_of").alias("span_start"),
            F.lead("as_of").over(status_window).alias("next_booking"),
        )
        .filter(F.col("orders") > 0)
        .withColumn("span_end", F.coalesce("next_booking", default_span_end))
    )
    snapshots = join_points_to_spans(snapshot_times, "as_of", running_totals)
    return snapshots.select("as_of", "status", "orders", "value_cents")


def _compute_status_deltas(bucketed_changes: DataFrame) -> DataFrame:
    """Emit rows with ``sign`` +1 for an order's state at ``as_of`` and -1 for its previous state.

    Only an order's latest change per hour is kept, so its window partition has at most one row per
    hour.
    """
    order_window = Window.partitionBy("order_id").orderBy("as_of")
    cents = order_cents("row_after.quantity", "row_after.price").alias("cents")
    state = F.when(F.isnotnull(state_after()), F.struct("row_after.status", cents))
    signed_states = F.stack(F.lit(2), F.lit(1), "state", F.lit(-1), "replaced")
    return (
        bucketed_changes.select("order_id", "as_of", "change_seq", state.alias("state"))
        .groupBy("order_id", "as_of")
        .agg(
            F.max("change_seq").alias("newest"),
            F.max_by("state", "change_seq").alias("state"),
        )
        # Ignore out-of-order changes committed after one with a higher sequence number.
        .withColumn(
            "takes_effect", F.col("newest") == F.max("newest").over(order_window)
        )
        .filter("takes_effect")
        .withColumn("replaced", F.lag("state").over(order_window))
        .select("as_of", signed_states.alias("sign", "booked"))
        .filter(F.isnotnull("booked"))
        .select("as_of", "sign", "booked.*")
    )


def order_backlog_hourly(spark: SparkSession, data: EventStore) -> DataFrame:
    """Report the order count and value per status at the end of each hour in the CDC feed.

    The database stores only current state; this history shows where and when backlogs built up.
    """
    return compute_hourly_backlog(read_changes(spark, data))
