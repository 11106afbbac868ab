"""Reconciliation of order events with the order database, and change feed continuity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.money import order_total
from eventpulse.operators.joins import union_all
from eventpulse.operators.ordered import with_next_row
from eventpulse.operators.skew import (
    deduplicate_and_choose_blocks,
    apply_with_skew_split,
)
from eventpulse.plans.orderdb.changes import CREATE, DELETE, UPDATE, state_after
from eventpulse.sources.recorded import EventStore, read_changes, read_events
from eventpulse.sources.topics import ORDERS

_COMPARED_COLUMNS = ("user_id", "product_id", "quantity", "price")


def reconcile_orders(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Reconcile each order that has a create in the change feed or an event since the feed began.

    An order's first create is its database record. Records and events are unioned and grouped by
    the compared columns, and a group containing both is a match. This avoids joining on hot keys.
    """
    db_records = (
        changes.filter(F.col("op") == CREATE)
        .groupBy("order_id")
        .agg(F.min_by("row_after", "change_seq").alias("created"))
        .select("order_id", *(f"created.{name}" for name in _COMPARED_COLUMNS))
        .withColumn("is_record", F.lit(True))
    )
    events = orders.filter(F.isnotnull("order_id")).select(
        "order_id", *_COMPARED_COLUMNS, "order_ts", F.lit(False).alias("is_record")
    )
    is_recorded = F.col("is_recorded")
    order_summary = (
        union_all([db_records, events])
        .groupBy("order_id", *_COMPARED_COLUMNS)
        .agg(
            F.bool_or("is_record").alias("is_recorded"),
            F.count_if(~F.col("is_record")).alias("events"),
            F.max("order_ts").alias("last_seen"),
        )
        .groupBy("order_id")
        .agg(
            F.sum("events").alias("event_rows"),
            F.bool_or(is_recorded).alias("has_record"),
            F.bool_or(is_recorded & (F.col("events") > 0)).alias("has_match"),
            F.max(F.when(is_recorded, order_total())).alias("recorded_total"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    verdict = (
        F.when(F.col("event_rows") == 0, "no_event")
        .when(~F.col("has_record"), "no_record")
        .when(F.col("has_match"), "match")
        .otherwise("mismatch")
    )
    feed_start = changes.select(F.min("changed_at")).scalar()
    return order_summary.filter(
        F.col("has_record") | (F.col("last_seen") >= feed_start)
    ).select("order_id", "event_rows", verdict.alias("verdict"), "recorded_total")


def find_continuity_breaks(changes: DataFrame) -> DataFrame:
    """Return updates and deletes that are inconsistent with the order's previous change.

    ``kind`` is ``no_start`` if there is no previous change, ``not_alive`` if the order did not exist
    after it, and ``other_state`` if its resulting state differs from a non-null ``row_before``.
    """

    def with_previous_change(df: DataFrame, is_skewed: bool) -> DataFrame:
        df, block = deduplicate_and_choose_blocks(
            df, is_skewed, ["order_id"], ["backwards"]
        )
        paired = with_next_row(
            df, ["order_id"], ["backwards"], block, ["change_seq", "state"]
        )
        return paired.withColumnRenamed("next", "previous")

    states = changes.withColumns(
        {"state": state_after(), "backwards": -F.col("change_seq")}
    )
    row_before = F.col("row_before")
    previous_state = F.col("previous.state")
    break_kind = (
        F.when(F.isnull("previous"), "no_start")
        .when(F.isnull(previous_state), "not_alive")
        .when(row_before != previous_state, "other_state")
    )
    return (
        apply_with_skew_split(
            states.drop("row_after"), "order_id", with_previous_change
        )
        .filter(F.col("op").isin(UPDATE, DELETE) & F.isnotnull(break_kind))
        .select(
            "order_id",
            F.col("previous.change_seq").alias("previous_seq"),
            "change_seq",
            "changed_at",
            break_kind.alias("kind"),
        )
    )


def order_reconciliation(spark: SparkSession, data: EventStore) -> DataFrame:
    """Report which orders match, differ or are missing between the events and the database.

    This explains discrepancies between the dashboard (from events) and accounting (from the database).
    """
    return reconcile_orders(read_events(spark, data, ORDERS), read_changes(spark, data))


def change_feed_breaks(spark: SparkSession, data: EventStore) -> DataFrame:
    """Report where the change feed is missing a change to an order.

    Log positions aren't consecutive, so sequence gaps can't reveal data loss. A missing change is
    only detectable when a before image doesn't match the previous change's after image.
    """
    return find_continuity_breaks(read_changes(spark, data))
