"""Clickstream sessionization based on an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.clock import MINUTE, seconds_between
from eventpulse.operators.sessions import with_session_no
from eventpulse.operators.skew import apply_with_skew_split
from eventpulse.sources.recorded import EventStore, read_events
from eventpulse.sources.topics import CLICKS

VISIT_GAP = 30 * MINUTE


def sessionize_clicks(clicks: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Return one row per session with its duration, click count, and entry and exit URLs.

    Timestamp ties resolve to the smallest URL for the entry and the largest for the exit.
    """

    def aggregate_sessions(df: DataFrame, is_skewed: bool) -> DataFrame:
        start, end = F.min("first_ts"), F.max("last_ts")
        return (
            with_session_no(df, ["user_id"], "click_ts", gap, is_skewed)
            .groupBy("user_id", "session_no", "url")
            .agg(
                F.count("*").alias("clicks"),
                F.min("click_ts").alias("first_ts"),
                F.max("click_ts").alias("last_ts"),
            )
            .groupBy("user_id", "session_no")
            .agg(
                start.alias("session_start"),
                end.alias("session_end"),
                seconds_between(start, end).alias("duration_seconds"),
                F.sum("clicks").alias("click_count"),
                F.count("url").alias("distinct_urls"),
                F.min(F.struct("first_ts", F.isnull("url"), "url"))["url"].alias(
                    "entry_url"
                ),
                F.max(F.struct("last_ts", "url"))["url"].alias("exit_url"),
            )
        )

    return apply_with_skew_split(
        clicks.filter(F.isnotnull("user_id")), "user_id", aggregate_sessions
    )


def click_sessions(spark: SparkSession, data: EventStore) -> DataFrame:
    """Sessionize each user's stored clicks with a 30-minute inactivity timeout."""
    return sessionize_clicks(read_events(spark, data, CLICKS))
