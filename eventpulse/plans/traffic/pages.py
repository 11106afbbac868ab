"""Click traffic by page, device and URL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpulse.functions.clock import HOUR, floor_time, utc_date
from eventpulse.functions.columns import all_not_null
from eventpulse.functions.text import normalize_lower, page_of
from eventpulse.operators.skew import repartition_by_keys
from eventpulse.sources.recorded import EventStore, read_events
from eventpulse.sources.topics import CLICKS

# At this capacity, the frequent-items sketch's error is below 0.025% of a day's clicks.
# A 0.45% threshold therefore includes every URL with at least 0.5% and none below 0.4%, so at
# most 250 URLs can qualify.
_SKETCH_CAPACITY = 10_000
_MIN_REPORTED_SHARE = 0.0045
_MAX_REPORTED_URLS = 250


def aggregate_page_device_traffic(clicks: DataFrame) -> DataFrame:
    """Count hourly clicks and exact unique visitors by page and device; null marks a subtotal."""
    views = clicks.filter(F.isnotnull("click_ts")).select(
        floor_time("click_ts", HOUR).alias("hour_start"),
        page_of("url").alias("page"),
        normalize_lower("device_type", "unknown").alias("device"),
        "user_id",
    )
    grouping_sets = (["page", "device"], ["page"], ["device"], [])
    visitors = (
        F.when(all_not_null("page", "device"), F.sum("visitors"))
        .when(F.isnotnull("page"), F.sum("page_visitors"))
        .when(F.isnotnull("device"), F.sum("device_visitors"))
        .otherwise(F.sum("hour_visitors"))
    )
    return (
        _compute_additive_traffic(views, clicks.count())
        .groupingSets(
            [["hour_start", *cols] for cols in grouping_sets],
            "hour_start",
            "page",
            "device",
        )
        .agg(F.sum("click_count").alias("click_count"), visitors.alias("visitors"))
    )


def _compute_additive_traffic(views: DataFrame, estimated_rows: int) -> DataFrame:
    """Aggregate about ``estimated_rows`` views into additive counts by hour, page and device.

    For each subtotal, a visitor is attributed to only one of its groups. Views are pre-aggregated
    per user, which limits skew by reducing each user to one row per group.
    """
    user_hour_keys = ["user_id", "hour_start"]
    user_counts = repartition_by_keys(
        views.groupBy(*user_hour_keys, "device", "page").count(),
        user_hour_keys,
        estimated_rows,
    )
    prev_page, prev_device = (
        F.lag(name).over(Window.partitionBy(*user_hour_keys).orderBy(name))
        for name in ("page", "device")
    )
    first_row_flags = {
        "page_visitors": ~F.equal_null("page", prev_page),
        "device_visitors": ~F.equal_null("device", prev_device),
        "hour_visitors": F.isnull(prev_device),
    }
    return (
        user_counts.withColumns(first_row_flags)
        .groupBy("hour_start", "page", "device")
        .agg(
            F.sum("count").alias("click_count"),
            F.count("user_id").alias("visitors"),
            *(
                F.count_if(F.col(name) & F.isnotnull("user_id")).alias(name)
                for name in first_row_flags
            ),
        )
    )


def find_heavy_hitters(clicks: DataFrame) -> DataFrame:
    """Return estimated click counts for URLs with roughly 0.5% or more of a day's clicks.

    Each task emits one bounded-size sketch per day, so the long tail is never shuffled.
    """
    top_urls = F.call_function(
        "approx_top_k", F.col("url"), F.lit(_MAX_REPORTED_URLS), F.lit(_SKETCH_CAPACITY)
    )
    return (
        clicks.filter(all_not_null("url", "click_ts"))
        .groupBy(utc_date("click_ts").alias("click_date"))
        .agg(top_urls.alias("top"), F.count("*").alias("day_clicks"))
        .select(
            "click_date", F.inline("top").alias("url", "clicks_approx"), "day_clicks"
        )
        .filter(F.col("clicks_approx") >= _MIN_REPORTED_SHARE * F.col("day_clicks"))
    )


def traffic_by_page_device(spark: SparkSession, data: EventStore) -> DataFrame:
    """Report hourly clicks and visitors by page and device, with subtotals for each."""
    return aggregate_page_device_traffic(read_events(spark, data, CLICKS))


def heavy_hitter_urls(spark: SparkSession, data: EventStore) -> DataFrame:
    """Report each day's high-traffic URLs as candidates for caching or investigation."""
    return find_heavy_hitters(read_events(spark, data, CLICKS))
