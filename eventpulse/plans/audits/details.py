"""Data quality audits of the raw detail tables: duplicate ids, missing values and stream gaps."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpulse.functions.clock import (
    MICROSECOND,
    MINUTE,
    to_micros,
    micros_between,
    seconds_between,
    shift_time,
    time_bucket_index,
    utc_date,
)
from eventpulse.operators.joins import join_lookup, union_all
from eventpulse.operators.spans import aggregate_over_spans
from eventpulse.session import materialize
from eventpulse.sources.recorded import EventStore, read_events
from eventpulse.sources.topics import TOPICS, Topic


def repeated_ids(events: DataFrame, topic: Topic) -> DataFrame:
    """Find duplicate ids and classify their rows as exact duplicates, distinct events, or both.

    Nearly all ids are unique, so ids are counted first and full rows are compared only for the
    duplicates.
    """
    id_column = topic.id_column
    time_column = topic.time_column
    events_with_ids = events.filter(F.isnotnull(id_column))
    duplicate_ids = (
        events_with_ids.groupBy(id_column)
        .count()
        .filter(F.col("count") > 1)
        .select(id_column)
    )
    row_count = F.sum("count")
    version_count = F.count("*")
    kind = (
        F.when(version_count == 1, "resent")
        .when(version_count == row_count, "reused")
        .otherwise("both")
    )
    return (
        join_lookup(
            events_with_ids, materialize(duplicate_ids), [id_column], "left_semi"
        )
        .groupBy(*topic.event_columns)
        .count()
        .groupBy(F.col(id_column).alias("event_id"))
        .agg(
            row_count.alias("row_count"),
            version_count.alias("versions"),
            kind.alias("kind"),
            F.min(time_column).alias("first_ts"),
            F.max(time_column).alias("last_ts"),
        )
    )


def column_profile(events: DataFrame, topic: Topic) -> DataFrame:
    """Count nulls, empty or padded strings and approximate distinct values, per day and column.

    All columns are profiled in a single pass, and only the daily aggregates are unpivoted.
    """
    profiles = [
        _profile_column(name, data_type)
        for name, data_type in topic.event_columns.items()
    ]
    events_by_day = events.groupBy(utc_date(topic.time_column).alias("event_date"))
    return events_by_day.agg(F.inline(F.array(*profiles)))


def _profile_column(name: str, data_type: str) -> Column:
    value = F.col(name)
    text = value if data_type == "STRING" else F.lit(None).cast("string")
    # Hash the values first: the HLL sketch supports only a few types and ignores empty strings.
    sketch = F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)))
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("null_count"),
        F.count_if(text == "").alias("empty_count"),
        F.count_if(text.startswith(" ") | text.endswith(" ")).alias("padded_count"),
        F.hll_sketch_estimate(sketch).alias("distinct_approx"),
    )


def find_stream_gaps(
    event_times: DataFrame, gap_threshold: timedelta = 5 * MINUTE
) -> DataFrame:
    """Find gaps in each ``stream``'s ``event_ts`` and count other streams' events during them.

    A gap longer than ``gap_threshold`` can't fit in a time bucket of that size, so comparing
    consecutive non-empty buckets finds every such gap without sorting the events.
    """
    stream_window = Window.partitionBy("stream").orderBy("slot")
    gaps = (
        event_times.filter(F.isnotnull("event_ts"))
        .groupBy("stream", time_bucket_index("event_ts", gap_threshold).alias("slot"))
        .agg(F.min("event_ts").alias("span_end"), F.max("event_ts").alias("latest"))
        .select(
            "stream",
            F.lag("latest").over(stream_window).alias("silent_from"),
            "span_end",
        )
        .filter(micros_between("silent_from", "span_end") > to_micros(gap_threshold))
        .withColumn("span_start", shift_time("silent_from", MICROSECOND))
    )
    # A stream has no events within its own gap, so all streams can be counted together.
    gaps_with_counts = aggregate_over_spans(
        event_times, "event_ts", materialize(gaps), {"events": (F.sum, F.lit(1))}
    )
    return gaps_with_counts.select(
        "stream",
        "silent_from",
        F.col("span_end").alias("silent_until"),
        seconds_between("silent_from", "span_end").alias("silent_seconds"),
        F.coalesce("events", F.lit(0)).alias("other_events"),
    )


def event_id_audit(spark: SparkSession, data: EventStore) -> DataFrame:
    """Report duplicate ids: harmless duplicate deliveries, or ids reused after a producer restart.

    Where ids are reused, deduplicating by id alone would drop real events.
    """
    return _compute_per_stream(spark, data, repeated_ids)


def detail_quality_profile(spark: SparkSession, data: EventStore) -> DataFrame:
    """Profile the three detail tables by day and column to show when a field's quality degraded."""
    return _compute_per_stream(spark, data, column_profile)


def feed_silences(spark: SparkSession, data: EventStore) -> DataFrame:
    """Find gaps of over five minutes in which a stream stored no events.

    ``other_events`` distinguishes a single failed stream from a site-wide outage.
    """

    def select_event_time(events: DataFrame, topic: Topic) -> DataFrame:
        return events.select(F.col(topic.time_column).alias("event_ts"))

    return find_stream_gaps(_compute_per_stream(spark, data, select_event_time))


def _compute_per_stream(
    spark: SparkSession,
    data: EventStore,
    transform: Callable[[DataFrame, Topic], DataFrame],
) -> DataFrame:
    results = {
        topic.stream: transform(read_events(spark, data, topic), topic)
        for topic in TOPICS
    }
    return union_all(
        df.select(F.lit(stream).alias("stream"), "*") for stream, df in results.items()
    )
