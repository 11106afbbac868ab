"""Per-service error reports: daily scorecards, error signatures and alert episodes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpulse.functions.clock import (
    DAY,
    MINUTE,
    floor_time,
    timestamp_literal,
    epoch_minute,
    seconds_between,
    utc_date,
)
from eventpulse.functions.text import extract_error_signature
from eventpulse.operators.sessions import with_session_no
from eventpulse.plans.alerts import ERROR, WARN, is_fatal
from eventpulse.sample_week import LAST_DAY
from eventpulse.sources.recorded import EventStore, read_events
from eventpulse.sources.topics import ERRORS

_MINUTES_PER_DAY = DAY // MINUTE


def count_errors_by_minute(errors: DataFrame) -> DataFrame:
    """Count ``errors`` and ``fatals`` per service and epoch ``minute``, omitting empty minutes."""
    return (
        errors.filter(F.isnotnull("error_ts"))
        .groupBy("service_name", epoch_minute("error_ts"))
        .agg(F.count("*").alias("errors"), F.count_if(is_fatal()).alias("fatals"))
    )


def count_observed_minutes(counts: DataFrame) -> DataFrame:
    """Return one row with the number of minutes covered by :func:`count_errors_by_minute` output.

    Used for average rates. Hours with no errors are excluded so bad timestamps don't dilute them.
    """
    return counts.select(60 * F.count_distinct(F.floor(F.col("minute") / 60)))


def build_daily_scorecard(errors: DataFrame) -> DataFrame:
    """Compute severity counts, minutes with a fatal error and the peak minute per day and service."""
    minute_counts = (
        errors.filter(F.isnotnull("error_ts"))
        .groupBy("service_name", floor_time("error_ts", MINUTE).alias("minute_start"))
        .agg(
            F.count("*").alias("total"),
            F.count_if(F.col("severity") == WARN).alias("warnings"),
            F.count_if(F.col("severity") == ERROR).alias("errors"),
            F.count_if(is_fatal()).alias("fatals"),
        )
    )
    total, fatals = F.col("total"), F.col("fatals")
    fatal_minutes = F.count_if(fatals > 0)
    return minute_counts.groupBy(
        utc_date("minute_start").alias("error_date"), "service_name"
    ).agg(
        F.sum("warnings").alias("warn_count"),
        F.sum("errors").alias("error_count"),
        F.sum(fatals).alias("fatal_count"),
        F.sum(total - F.col("warnings") - F.col("errors") - fatals).alias(
            "other_count"
        ),
        fatal_minutes.alias("fatal_minutes"),
        ((_MINUTES_PER_DAY - fatal_minutes) / _MINUTES_PER_DAY).alias(
            "fatal_free_share"
        ),
        F.min_by("minute_start", F.struct(-total, "minute_start")).alias(
            "worst_minute"
        ),
        F.max(total).alias("worst_minute_rows"),
    )


def group_errors_by_signature(errors: DataFrame, new_since: datetime) -> DataFrame:
    """Group each service's errors by message signature, ignoring numbers, case and whitespace.

    ``is_new`` flags signatures first seen at or after ``new_since``.
    """
    return errors.groupBy(
        "service_name", extract_error_signature("error_message").alias("signature")
    ).agg(
        F.count("*").alias("occurrences"),
        F.count_if(is_fatal()).alias("fatal_count"),
        F.min("error_ts").alias("first_seen"),
        F.max("error_ts").alias("last_seen"),
        F.coalesce(
            F.min("error_ts") >= timestamp_literal(new_since), F.lit(False)
        ).alias("is_new"),
    )


def sessionize_fatal_errors(
    errors: DataFrame, gap: timedelta = 5 * MINUTE
) -> DataFrame:
    """Sessionize each service's fatal errors into episodes, with ``gap`` as the inactivity timeout.

    ``top_message`` is the most frequent non-null message, with ties broken in ascending order.
    """
    message_sort_key = F.struct(
        F.isnull("error_message"), -F.col("alerts"), "error_message"
    )
    previous_end = F.lag("ended_at").over(
        Window.partitionBy("service_name").orderBy("session_no")
    )
    return (
        with_session_no(errors.filter(is_fatal()), ["service_name"], "error_ts", gap)
        .groupBy("service_name", "session_no", "error_message")
        .agg(
            F.count("*").alias("alerts"),
            F.min("error_ts").alias("first_ts"),
            F.max("error_ts").alias("last_ts"),
        )
        .groupBy("service_name", "session_no")
        .agg(
            F.min("first_ts").alias("started_at"),
            F.max("last_ts").alias("ended_at"),
            F.sum("alerts").alias("alert_count"),
            F.min(message_sort_key)["error_message"].alias("top_message"),
        )
        .withColumn("quiet_seconds", seconds_between(previous_end, "started_at"))
        .drop("session_no")
    )


def service_health_daily(spark: SparkSession, data: EventStore) -> DataFrame:
    """Report a daily scorecard per service, with ``fatal_free_share`` as a proxy for availability."""
    return build_daily_scorecard(read_events(spark, data, ERRORS))


def error_signatures(
    spark: SparkSession, data: EventStore, new_since: datetime = LAST_DAY
) -> DataFrame:
    """Report each service's error signatures, flagging those first seen since ``new_since``.

    This reduces the error log to a list short enough to review after a release.
    """
    return group_errors_by_signature(read_events(spark, data, ERRORS), new_since)


def alert_episodes(spark: SparkSession, data: EventStore) -> DataFrame:
    """Group bursts of fatal errors into episodes, to count outages rather than individual alerts."""
    return sessionize_fatal_errors(read_events(spark, data, ERRORS))
