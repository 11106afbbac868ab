"""Abandoned cart detection: cart views with no order from the same user within a timeout.

A stream-stream join would pair every view from a shared account with each of its orders in a single
task. Instead, time is bucketed into slots as long as the timeout. A view converts if and only if
the user's *last* order in the same slot is at or after the view, or the user's *first* order in the
next slot is at or before the deadline. Orders therefore reduce to two timestamps per user and slot,
and each view joins to at most one row.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.clock import MINUTE, to_micros, shift_time, time_bucket_index
from eventpulse.functions.columns import all_not_null
from eventpulse.functions.text import CART_PAGE
from eventpulse.operators.joins import join_lookup, union_all
from eventpulse.plans.metrics import (
    ACTIVE_USER_METRIC,
    ORDER_METRIC,
    get_watermark_delays,
)
from eventpulse.session import cached
from eventpulse.sources.tables import POSITION_COLUMNS, Table, by_day
from eventpulse.sources.topics import CLICKS, ORDERS, POSITION_KEYS, decode, may_contain
from eventpulse.sources.warehouse import Warehouse
from eventpulse.streaming.runner import StreamRunner, run_available_now
from eventpulse.streaming.waiting import WatermarkBuffer

ABANDONED_CARTS = Table(
    "abandoned_carts",
    {
        **POSITION_COLUMNS,
        "user_id": "STRING",
        "click_ts": "TIMESTAMP",
        "deadline": "TIMESTAMP",
    },
    by_day("click_ts"),
)
# Buffers pending views and orders that may still match. Each row has one of the two timestamps.
OPEN_CARTS = WatermarkBuffer(
    "waiting_carts",
    {
        **POSITION_COLUMNS,
        "user_id": "STRING",
        "click_ts": "TIMESTAMP",
        "order_ts": "TIMESTAMP",
    },
    get_watermark_delays(ACTIVE_USER_METRIC, ORDER_METRIC),
)


def extract_cart_events(
    click_records: DataFrame, order_records: DataFrame
) -> DataFrame:
    """Return cart views and orders that have a user and timestamp, in the ``OPEN_CARTS`` schema."""
    views = (
        decode(
            click_records.filter(may_contain("cart")), CLICKS, only=["user_id", "url"]
        )
        .filter(
            F.col("url").startswith(CART_PAGE) & all_not_null("user_id", "click_ts")
        )
        .select(*POSITION_KEYS, "user_id", "click_ts")
    )
    orders = (
        decode(order_records, ORDERS, only=["user_id"])
        .filter(all_not_null("user_id", "order_ts"))
        .select("user_id", "order_ts")
    )
    return union_all([views, orders])


def find_abandoned_views(
    views: DataFrame, orders: DataFrame, wait: timedelta
) -> DataFrame:
    """Return the ``views`` whose user has no order in ``[click_ts, click_ts + wait]``."""
    slot = F.col("slot")
    bounds = _order_bounds_by_slot(orders, wait)
    order_lookup = (
        union_all(
            [bounds.drop("first"), bounds.drop("last").withColumn("slot", slot - 1)]
        )
        .groupBy("user_id", slot)
        .agg(F.max("last").alias("last_in_slot"), F.min("first").alias("first_in_next"))
    )
    bucketed_views = views.withColumns(
        {
            "deadline": shift_time("click_ts", wait),
            "slot": time_bucket_index("click_ts", wait),
        }
    )
    ordered_in_slot = F.col("last_in_slot") >= F.col("click_ts")
    ordered_in_next_slot = F.col("first_in_next") <= F.col("deadline")
    return (
        join_lookup(bucketed_views, order_lookup, ["user_id", "slot"], "left")
        .filter(~(ordered_in_slot | ordered_in_next_slot).eqNullSafe(True))
        .select(*ABANDONED_CARTS.columns)
    )


def _order_bounds_by_slot(orders: DataFrame, wait: timedelta) -> DataFrame:
    return orders.groupBy(
        "user_id", time_bucket_index("order_ts", wait).alias("slot")
    ).agg(F.min("order_ts").alias("first"), F.max("order_ts").alias("last"))


def write_abandoned_carts(
    warehouse: Warehouse, arrived: DataFrame, batch_no: int, wait: timedelta
) -> None:
    """Write abandoned views whose deadline both topics' watermarks have passed as of this batch.

    Views that are not yet due stay buffered. A view that arrives after the watermarks have passed
    its deadline is dropped, since its orders may already have been evicted from state.
    """
    due = F.unix_micros(F.coalesce("click_ts", "order_ts")) + to_micros(wait) + 1
    is_view = F.isnotnull("click_ts")
    with cached(arrived.withColumn("due", due)) as events:
        batch = OPEN_CARTS.turn(warehouse, batch_no, events)
        views = union_all([batch.waiting(until=batch.now), events]).filter(
            is_view & batch.falls_due()
        )
        orders = union_all(
            [batch.waiting(until=batch.now + to_micros(wait)), events]
        ).filter(~is_view)
        # Only a previous attempt at this same batch could have written these views.
        batch_filter = F.col("deadline") >= F.timestamp_micros(F.lit(batch.before))
        abandoned = find_abandoned_views(views, orders, wait)
        warehouse.append_missing(
            ABANDONED_CARTS, abandoned, POSITION_KEYS, among=batch_filter
        )

        boundary_orders = _order_bounds_by_slot(
            events.filter(~is_view), wait
        ).withColumn("order_ts", F.explode(F.array_distinct(F.array("first", "last"))))
        batch.leave(
            union_all([events.filter(is_view), boundary_orders]).withColumn("due", due)
        )


def start_abandoned_carts(runner: StreamRunner, wait: timedelta = 30 * MINUTE) -> None:
    """Append each abandoned cart view once to ``abandoned_carts``."""
    events = extract_cart_events(
        *(runner.records(topic, ABANDONED_CARTS) for topic in (CLICKS, ORDERS))
    )
    runner.each_batch(
        ABANDONED_CARTS, events, partial(write_abandoned_carts, wait=wait)
    )


def cart_abandonment_stream(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream cart views with no order from the same user within 30 minutes.

    Writes one row per view message, including duplicates, once the watermark passes its deadline.
    The output feeds reminder emails, and a spike in volume suggests a broken checkout.
    """
    return run_available_now(start_abandoned_carts, spark, data, warehouse).read(
        ABANDONED_CARTS
    )
