"""Detect activity that distorts the metrics: price outliers, double submissions and click bursts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpulse.functions.clock import (
    MINUTE,
    seconds_between,
    shift_time,
    time_bucket_index,
)
from eventpulse.functions.columns import all_not_null
from eventpulse.functions.money import is_finite, order_total
from eventpulse.operators.joins import join_lookup
from eventpulse.operators.ordered import time_block, with_next_row
from eventpulse.operators.quantiles import compute_exact_distribution
from eventpulse.operators.skew import (
    deduplicate_and_choose_blocks,
    apply_with_skew_split,
)
from eventpulse.session import materialize
from eventpulse.sources.recorded import EventStore, read_events
from eventpulse.sources.topics import CLICKS, ORDERS


def find_price_outliers(
    orders: DataFrame, factor: float = 4.0, min_prices: int = 5
) -> DataFrame:
    """Return orders priced more than ``factor`` times above or below their product's median price.

    The median is exact, uses only positive prices, and requires at least ``min_prices`` of them.
    """
    price = F.col("price")
    median_price = F.col("usual_price")
    valid_orders = orders.filter(F.isnotnull("product_id") & is_finite(price))
    medians = compute_exact_distribution(
        valid_orders.filter(price > 0), ["product_id"], "price", usual_price=50
    )
    direction = F.when(price > median_price * factor, "high").when(
        price < median_price / factor, "low"
    )
    return (
        join_lookup(
            valid_orders,
            medians.filter(F.col("value_count") >= min_prices),
            ["product_id"],
        )
        .select(
            "order_id",
            "product_id",
            "order_ts",
            price,
            median_price,
            direction.alias("direction"),
        )
        .filter(F.isnotnull("direction"))
    )


def find_repeat_submissions(
    orders: DataFrame, max_gap: timedelta = MINUTE
) -> DataFrame:
    """Return orders placed within ``max_gap`` of the same user's previous matching order.

    Orders match on product, quantity and price. Rows that also share an id and timestamp are
    duplicate deliveries and are ignored.
    """
    match_keys = ["user_id", "product_id", "quantity", "price"]
    order_keys = ["order_ts", "order_id"]

    def with_next_order(subset: DataFrame, is_skewed: bool) -> DataFrame:
        subset, block = deduplicate_and_choose_blocks(
            subset, is_skewed, match_keys, order_keys, time_block("order_ts")
        )
        return with_next_row(subset, match_keys, order_keys, block, order_keys)

    valid_orders = orders.select(*match_keys, *order_keys).filter(
        all_not_null(*match_keys, *order_keys)
    )
    gap_seconds = seconds_between("order_ts", "next.order_ts")
    return (
        apply_with_skew_split(valid_orders, "user_id", with_next_order)
        .filter(gap_seconds <= max_gap.total_seconds())
        .select(
            "next.order_id",
            "next.order_ts",
            "user_id",
            "product_id",
            order_total().alias("order_total"),
            F.col("order_id").alias("previous_order_id"),
            gap_seconds.alias("seconds_after"),
        )
    )


def find_click_burst_users(
    clicks: DataFrame, limit: int = 20, period: timedelta = MINUTE
) -> DataFrame:
    """Return users with more than ``limit`` distinct clicks in any trailing ``period``."""
    valid_clicks = clicks.filter(all_not_null("user_id", "click_ts"))
    # A burst spans at most two time buckets, so one of them must hold over half the limit. This
    # prefilter eliminates nearly all users before their full rows are shuffled.
    candidate_users = (
        valid_clicks.groupBy("user_id", time_bucket_index("click_ts", period))
        .count()
        .filter(F.col("count") > limit / 2)
        .select("user_id")
        .distinct()
    )
    click_counts = (
        join_lookup(
            valid_clicks, materialize(candidate_users), ["user_id"], "left_semi"
        )
        .distinct()
        .groupBy("user_id", "click_ts")
        .count()
    )
    rolling_count = F.col("pace")
    return (
        _with_rolling_count(click_counts, period)
        .groupBy("user_id", rolling_count)
        .agg(F.sum("count").alias("clicks"), F.min("click_ts").alias("first_ts"))
        .groupBy("user_id")
        .agg(
            F.sum("clicks").alias("click_count"),
            F.sum(F.when(rolling_count > limit, F.col("clicks"))).alias("burst_clicks"),
            F.min(F.when(rolling_count > limit, F.col("first_ts"))).alias(
                "first_burst_ts"
            ),
            F.max(rolling_count).alias("peak_pace"),
            F.max_by("first_ts", rolling_count).alias("peak_ts"),
        )
        .filter(F.col("peak_pace") > limit)
    )


def _with_rolling_count(click_counts: DataFrame, period: timedelta) -> DataFrame:
    """Add ``pace``, the sum of ``count`` over the trailing ``period``, per user and timestamp.

    Each click emits a positive delta and a negative one a period later, so the rolling count is a
    running sum. Unlike a sliding frame, its cost per click is independent of the click rate. With
    buckets one period long, the initial count equals the clicks that expire within the bucket, so
    each bucket can be computed independently.
    """
    count = F.col("count")
    deltas = F.stack(
        F.lit(2), "click_ts", count, shift_time("click_ts", period), -count
    )
    running_window = Window.partitionBy("slot", "user_id").orderBy("click_ts")
    bucket_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    initial_count = -F.sum(F.least(count, F.lit(0))).over(bucket_window)
    return (
        click_counts.select("user_id", deltas.alias("click_ts", "count"))
        .withColumn("slot", time_bucket_index("click_ts", period))
        .withColumn("pace", initial_count + F.sum(count).over(running_window))
        .filter(count > 0)
    )


def price_outlier_orders(spark: SparkSession, data: EventStore) -> DataFrame:
    """Find orders whose price is far from their product's median price.

    A misplaced decimal point can cause a false revenue spike, so use this to validate spikes.
    """
    return find_price_outliers(read_events(spark, data, ORDERS))


def double_submitted_orders(spark: SparkSession, data: EventStore) -> DataFrame:
    """Find orders resubmitted within a minute, e.g. by a second click on a slow checkout.

    They differ in id or timestamp, so deduplication doesn't remove them, and they may need a refund.
    """
    return find_repeat_submissions(read_events(spark, data, ORDERS))


def click_burst_users(spark: SparkSession, data: EventStore) -> DataFrame:
    """Find accounts with click rates too high for one person, e.g. scrapers and shared accounts."""
    return find_click_burst_users(read_events(spark, data, CLICKS))
