"""Exact shop metrics computed from detail rows, without overlapping windows or approximations."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.clock import MINUTE, floor_time, timestamp_literal
from eventpulse.functions.columns import sum_or_zero
from eventpulse.operators.joins import union_all
from eventpulse.plans.alerts import is_fatal
from eventpulse.plans.dashboard.tiles import TILE_PERIOD, truncate_to_utc_second
from eventpulse.sample_week import EVENTS_END
from eventpulse.sources.recorded import EventStore, read_events, read_period
from eventpulse.sources.topics import TOPICS


def compute_exact_tiles(
    orders: DataFrame, clicks: DataFrame, errors: DataFrame, split: datetime
) -> DataFrame:
    """Return one row per tile: ``current_value`` from ``split`` onward, ``previous_value`` before.

    Rows that are identical in all columns are duplicate deliveries and are counted once.
    """

    def build_tile(
        name: str,
        agg_func: Callable[[Column], Column],
        value_column: str,
        time_column: str,
    ) -> Column:
        is_current = F.col(time_column) >= timestamp_literal(split)
        return F.struct(
            F.lit(name).alias("metric"),
            agg_func(F.when(is_current, F.col(value_column)))
            .cast("double")
            .alias("current_value"),
            agg_func(F.when(~is_current, F.col(value_column)))
            .cast("double")
            .alias("previous_value"),
        )

    def aggregate_tiles(events: DataFrame, *tiles: Column) -> DataFrame:
        return events.select(F.inline(F.array(*tiles)))

    order_tiles = aggregate_tiles(
        orders.distinct(),
        build_tile("orders", F.count, "order_id", "order_ts"),
        build_tile("revenue", sum_or_zero, "order_total", "order_ts"),
    )
    user_tile = aggregate_tiles(
        clicks, build_tile("active_users", F.count_distinct, "user_id", "click_ts")
    )
    error_tile = aggregate_tiles(
        errors.distinct(), build_tile("errors", F.count, "error_id", "error_ts")
    )
    return union_all([order_tiles, user_tile, error_tile]).withColumn(
        "ratio", F.try_divide("current_value", "previous_value")
    )


def compute_health_by_minute(
    orders: DataFrame, clicks: DataFrame, errors: DataFrame
) -> DataFrame:
    """Compute orders, revenue, clicks, users, errors and their ratios for each minute with events.

    The three inputs are unioned and aggregated together to avoid outer joins.
    """

    def floor_to_minute(time_column: str) -> Column:
        return floor_time(time_column, MINUTE).alias("minute_start")

    user_clicks = clicks.groupBy(floor_to_minute("click_ts"), "user_id").agg(
        F.count("click_id").alias("clicks")
    )
    order_rows = orders.select(floor_to_minute("order_ts"), "order_id", "order_total")
    error_rows = errors.select(floor_to_minute("error_ts"), "error_id", "severity")
    return (
        union_all([user_clicks, order_rows, error_rows])
        .filter(F.isnotnull("minute_start"))
        .groupBy("minute_start")
        .agg(
            F.count("order_id").alias("orders_count"),
            sum_or_zero("order_total").alias("revenue"),
            sum_or_zero("clicks").alias("click_count"),
            F.count("user_id").alias("active_users"),
            F.count("error_id").alias("error_count"),
            F.count_if(is_fatal() & F.isnotnull("error_id")).alias("fatal_count"),
        )
        .withColumn("errors_per_order", F.try_divide("error_count", "orders_count"))
        .withColumn("orders_per_user", F.try_divide("orders_count", "active_users"))
    )


def kpi_counted_once(
    spark: SparkSession, data: EventStore, now: datetime = EVENTS_END
) -> DataFrame:
    """Compute the four tiles for the last five minutes from deduplicated events.

    Use these values for reporting, since the live tiles sum overlapping windows and include
    duplicates. The previous five minutes are included for comparison.
    """
    end = truncate_to_utc_second(now)
    recent_events = (
        read_period(spark, data, topic, end - 2 * TILE_PERIOD, end) for topic in TOPICS
    )
    return compute_exact_tiles(*recent_events, split=end - TILE_PERIOD)


def shop_health_per_minute(spark: SparkSession, data: EventStore) -> DataFrame:
    """Report orders, revenue, clicks, users and errors per minute.

    A starting point for incident analysis: it shows which metric changed first and the impact.
    """
    return compute_health_by_minute(
        *(read_events(spark, data, topic) for topic in TOPICS)
    )
