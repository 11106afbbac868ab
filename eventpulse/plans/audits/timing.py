"""Compare event time with arrival time to help tune the watermark delay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpulse.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    floor_time,
    seconds_between,
    time_bucket_index,
)
from eventpulse.operators.joins import join_lookup, union_all
from eventpulse.operators.quantiles import approximate_quantiles
from eventpulse.session import materialize
from eventpulse.sources.recorded import EventStore, read_records
from eventpulse.sources.topics import TOPICS, decode

ALLOWED_LATENESS_SECONDS = (30, 60, 120, 360, 900, 3600)
BATCH_INTERVAL = 10 * SECOND
# No message is delayed this long, so a larger lag indicates a producer clock reset.
CLOCK_RESET_LAG = 30 * DAY


def compute_lag_percentiles(arrivals: DataFrame) -> DataFrame:
    """Summarize seconds of lag from ``event_ts`` to ``broker_ts``, per ``topic`` and arrival hour."""
    return (
        arrivals.withColumn("lag", seconds_between("event_ts", "broker_ts"))
        .groupBy("topic", floor_time("broker_ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            F.min("lag").alias("min_lag"),
            F.max("lag").alias("max_lag"),
            *approximate_quantiles("lag", p50_lag=0.5, p95_lag=0.95, p99_lag=0.99),
        )
    )


def count_clock_faults(arrivals: DataFrame) -> DataFrame:
    """Count messages timestamped by a faulty producer clock, per ``topic`` and arrival hour.

    A timestamp is ``ahead`` if it is more than a second later than the broker's, and ``coarse`` if
    it has no fractional seconds.
    """
    seconds_ahead = seconds_between("broker_ts", "event_ts")
    return arrivals.groupBy(
        "topic", floor_time("broker_ts", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("messages"),
        F.count_if(seconds_ahead > 1).alias("ahead_count"),
        F.greatest(F.max(seconds_ahead), F.lit(0.0)).alias("max_ahead_seconds"),
        F.count_if(seconds_ahead < -CLOCK_RESET_LAG.total_seconds()).alias(
            "reset_count"
        ),
        F.count_if(F.col("event_ts") == floor_time("event_ts", SECOND)).alias(
            "coarse_count"
        ),
    )


def compute_late_event_shares(
    arrivals: DataFrame, watermark_delays: Sequence[int] = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Compute each topic's share of late events for each candidate watermark delay, in seconds.

    Arrivals are grouped into ten-second batches, each taking its watermark from earlier batches.
    The running maximum is computed over batches (8,640 per day) rather than individual messages.
    """
    batch = time_bucket_index("broker_ts", BATCH_INTERVAL).alias("batch")
    # Both sides of the join need the event times, and materializing is cheaper than decoding twice.
    event_times = materialize(arrivals.select("topic", batch, "event_ts"))
    topic_window = Window.partitionBy("topic").orderBy("batch")
    watermarks = (
        event_times.groupBy("topic", "batch")
        .agg(F.max("event_ts").alias("newest"))
        .withColumn(
            "seen", F.max(F.lag("newest").over(topic_window)).over(topic_window)
        )
    )
    event_lateness = join_lookup(
        event_times, watermarks, ["batch", "topic"]
    ).withColumn("seconds_behind", seconds_between("event_ts", "seen"))
    all_topics = arrivals.sparkSession.range(1).select(
        F.explode(F.lit([topic.name for topic in TOPICS])).alias("topic")
    )
    counts_per_delay = [
        F.struct(
            F.lit(delay_seconds).alias("allowance_seconds"),
            F.count("event_ts").alias("messages"),
            F.count_if(F.col("seconds_behind") > delay_seconds).alias("late_messages"),
        )
        for delay_seconds in watermark_delays
    ]
    return (
        union_all([event_lateness, all_topics])
        .groupBy("topic")
        .agg(F.inline(F.array(*counts_per_delay)))
        .withColumn("late_share", F.try_divide("late_messages", "messages"))
    )


def arrival_lag_percentiles(spark: SparkSession, data: EventStore) -> DataFrame:
    """Report event-to-broker lag per topic and hour, to identify backlogged producers."""
    return compute_lag_percentiles(_read_arrivals(spark, data))


def sender_clock_audit(spark: SparkSession, data: EventStore) -> DataFrame:
    """Count messages from producer clocks that run ahead, were reset or lack sub-second precision.

    A single clock that runs ahead advances the shared watermark, reducing the allowed lateness for
    all other producers by ``max_ahead_seconds``.
    """
    return count_clock_faults(_read_arrivals(spark, data))


def lateness_allowance_tuning(spark: SparkSession, data: EventStore) -> DataFrame:
    """Report each topic's share of late events under different watermark delays.

    This quantifies the trade-off: a longer delay gives more complete metrics but a staler dashboard.
    """
    return compute_late_event_shares(_read_arrivals(spark, data))


def _read_arrivals(spark: SparkSession, data: EventStore) -> DataFrame:
    """Read ``topic``, ``broker_ts`` and ``event_ts`` for all records with a parseable event time."""
    return union_all(
        decode(read_records(spark, data, topic), topic, only=[])
        .withColumnRenamed(topic.time_column, "event_ts")
        .select(F.lit(topic.name).alias("topic"), "broker_ts", "event_ts")
        for topic in TOPICS
    ).filter(F.isnotnull("event_ts"))
