"""Predict from a visit's first minute whether it will convert to an order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.clock import (
    MICROSECOND,
    MINUTE,
    timestamp_literal,
    shift_time,
)
from eventpulse.functions.columns import all_not_null
from eventpulse.functions.text import (
    CART_PAGE,
    CHECKOUT_PAGE,
    PRODUCT_PAGE,
    SEARCH_PAGE,
)
from eventpulse.models.logistic import Features, LogisticModel
from eventpulse.models.store import save_model
from eventpulse.operators.joins import union_all
from eventpulse.operators.ordered import time_block, with_running_totals
from eventpulse.operators.sessions import aggregate_sessions
from eventpulse.operators.skew import apply_with_skew_split
from eventpulse.plans.traffic.visits import VISIT_GAP
from eventpulse.sample_week import TRAINING_END
from eventpulse.session import materialize
from eventpulse.sources.recorded import EventStore, read_events
from eventpulse.sources.topics import CLICKS, ORDERS
from eventpulse.sources.warehouse import Warehouse

MODEL_NAME = "purchase_propensity"
OPENING_DURATION = MINUTE
# Orders placed within this period after a visit's last click are attributed to the visit.
ORDER_GRACE_PERIOD = 5 * MINUTE

_PAGE_FLAGS = {
    "saw_search": SEARCH_PAGE,
    "saw_product": PRODUCT_PAGE,
    "saw_cart": CART_PAGE,
    "saw_checkout": CHECKOUT_PAGE,
}
_DEVICE_FLAGS = {"on_desktop": "desktop", "on_mobile": "mobile"}


def build_features() -> Features:
    """Return features for a visit's first minute and the user's visit and order history."""
    return {
        **{name: F.col(name) for name in [*_PAGE_FLAGS, *_DEVICE_FLAGS]},
        "visits": F.ln("session_no"),
        "orders_per_visit": F.log1p(F.col("earlier_orders") / F.col("session_no")),
    }


def summarize_visit_openings(clicks: DataFrame) -> DataFrame:
    """Return one row per visit, with flags for the pages and devices seen in its first minute.

    Aggregating only the earliest timestamp per flag avoids joining clicks back to their visits.
    """
    flags = {name: F.col("url").startswith(page) for name, page in _PAGE_FLAGS.items()}
    flags |= {
        name: F.col("device_type") == device for name, device in _DEVICE_FLAGS.items()
    }
    first_seen_aggs = {
        name: (F.min, F.when(flag, F.col("click_ts"))) for name, flag in flags.items()
    }
    user_clicks = clicks.filter(F.isnotnull("user_id"))
    feature_cutoff = shift_time("session_start", OPENING_DURATION)
    return aggregate_sessions(
        user_clicks, ["user_id"], "click_ts", VISIT_GAP, first_seen_aggs
    ).withColumns(
        {
            name: F.coalesce(F.col(name) <= feature_cutoff, F.lit(False))
            for name in flags
        }
    )


def with_order_history_and_label(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the user's ``earlier_orders`` count and a ``label`` for whether the visit converted.

    Both are derived from the user's running order count just before and just after the visit.
    """

    def compute_history_and_label(timeline: DataFrame, is_skewed: bool) -> DataFrame:
        block = None
        if is_skewed:
            block = time_block("ts")
            timeline = timeline.groupBy(*visits.columns, "ts").agg(
                F.sum("orders").alias("orders")
            )
        count_before = F.min(F.zeroifnull("so_far"))
        count_after = F.max(F.zeroifnull("so_far"))
        return (
            with_running_totals(
                timeline, ["user_id"], "ts", block, {"so_far": (F.sum, "orders")}
            )
            .filter(F.isnotnull("session_no"))
            .groupBy(*visits.columns)
            .agg(
                count_before.alias("earlier_orders"),
                (count_after > count_before).alias("label"),
            )
        )

    valid_orders = orders.filter(all_not_null("user_id", "order_ts"))
    order_events = valid_orders.select(
        "user_id", F.col("order_ts").alias("ts"), F.lit(1).alias("orders")
    )
    boundary_times = F.array(
        shift_time("session_start", -MICROSECOND),
        shift_time("session_end", ORDER_GRACE_PERIOD),
    )
    visit_boundaries = visits.withColumn("ts", F.explode(boundary_times))
    return apply_with_skew_split(
        union_all([visit_boundaries, order_events]),
        "user_id",
        compute_history_and_label,
    )


def purchase_propensity(
    spark: SparkSession,
    data: EventStore,
    warehouse: Warehouse | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Fit on visits known to have ended by ``training_end``, save the model, and score later visits.

    The scores sum to the expected number of orders from visits in progress.
    """
    visits = summarize_visit_openings(read_events(spark, data, CLICKS))
    examples = materialize(
        with_order_history_and_label(
            materialize(visits), read_events(spark, data, ORDERS)
        )
    )
    completed_visits = examples.filter(
        F.col("session_end") < timestamp_literal(training_end - VISIT_GAP)
    )
    model = LogisticModel.fit(completed_visits, build_features())
    save_model(warehouse or Warehouse.scratch(spark), MODEL_NAME, model)
    return examples.filter(
        F.col("session_start") >= timestamp_literal(training_end)
    ).select(
        "user_id",
        "session_start",
        "label",
        model.score(build_features()).alias("score"),
    )
