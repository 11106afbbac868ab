"""Active user metrics: exact daily counts and HyperLogLog sketches for longer periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpulse.functions.clock import DAY, HOUR, floor_time, shift_time, utc_date
from eventpulse.functions.columns import all_not_null
from eventpulse.sources.recorded import EventStore, read_events
from eventpulse.sources.tables import Table, by_day
from eventpulse.sources.topics import CLICKS
from eventpulse.sources.warehouse import Warehouse

VISITOR_SKETCHES = Table(
    "visitor_sketches",
    {"hour_start": "TIMESTAMP", "click_count": "BIGINT", "users_sketch": "BINARY"},
    by_day("hour_start"),
)

# 2^14 registers: at most 16 KB per hour, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_DAYS_PER_WEEK = 7
# The Unix epoch is a Thursday, so a three-day offset aligns weeks to Monday.
_EPOCH_OFFSET_FROM_MONDAY = 3 * DAY


def build_hourly_sketches(clicks: DataFrame) -> DataFrame:
    """Return the click count and a mergeable HyperLogLog sketch of user IDs for each hour."""
    # Hash the IDs first: the sketch ignores empty strings, which are valid user IDs.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_LG_CONFIG_K)
    return (
        clicks.filter(all_not_null("user_id", "click_ts"))
        .groupBy(floor_time("click_ts", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("click_count"), sketch.alias("users_sketch"))
    )


def estimate_users_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into clicks and estimated users per hour, day and week (starting Monday)."""
    epoch_week_start = floor_time(
        shift_time("hour_start", _EPOCH_OFFSET_FROM_MONDAY), _DAYS_PER_WEEK * DAY
    )
    period_starts = {
        "hour": F.col("hour_start"),
        "day": floor_time("hour_start", DAY),
        "week": shift_time(epoch_week_start, -_EPOCH_OFFSET_FROM_MONDAY),
    }
    return (
        sketches.withColumns(period_starts)
        .unpivot(
            ["click_count", "users_sketch"],
            list(period_starts),
            "grain",
            "period_start",
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("click_count").alias("click_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).alias(
                "users_approx"
            ),
        )
    )


def compute_daily_audience(clicks: DataFrame) -> DataFrame:
    """Return exact active, new, retained and trailing seven-day user counts per day with activity.

    Each active day is exploded into the dates before the user's next active day, up to a week. A
    user therefore appears once per date, which avoids a second distinct count for weekly users.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_since_active = F.datediff("day", F.lag("day").over(user_window))
    days_covered = F.least(
        F.datediff(F.lead("day").over(user_window), "day"), F.lit(_DAYS_PER_WEEK)
    )
    is_active = F.col("ahead") == 0
    return (
        clicks.filter(all_not_null("user_id", "click_ts"))
        .select("user_id", utc_date("click_ts").alias("day"))
        .distinct()
        .withColumns({"away": days_since_active, "covered": days_covered})
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.col("covered") - 1)))
        .groupBy(F.date_add("day", "ahead").alias("activity_date"))
        .agg(
            F.count_if(is_active).alias("active_users"),
            F.count_if(is_active & F.isnull("away")).alias("new_users"),
            F.count_if(is_active & (F.col("away") == 1)).alias("retained_users"),
            F.count("*").alias("weekly_users"),
        )
        .filter(F.col("active_users") > 0)
        .withColumn("stickiness", F.col("active_users") / F.col("weekly_users"))
    )


def active_users_rollup(
    spark: SparkSession, data: EventStore, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert hourly visitor sketches and roll up the stored table by hour, day and week.

    Distinct counts aren't additive, but sketches are mergeable, so longer periods don't need to
    rescan the clicks. Each load overwrites only the hours it covers.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    sketches = build_hourly_sketches(read_events(spark, data, CLICKS))
    warehouse.upsert(VISITOR_SKETCHES, sketches, ["hour_start"])
    return estimate_users_by_period(warehouse.read(VISITOR_SKETCHES))


def daily_active_users(spark: SparkSession, data: EventStore) -> DataFrame:
    """Report exact daily, new, retained and trailing seven-day active users to track retention."""
    return compute_daily_audience(read_events(spark, data, CLICKS))
