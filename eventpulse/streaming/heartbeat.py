"""Heartbeat monitoring that detects when one of the three topics stops receiving messages.

A metric's windows close only when its own topic's watermark advances, so a failed producer freezes
the dashboard instead of raising an alert. Here all topics share one watermark on the broker
timestamp, so active topics close the windows of an idle one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.clock import MINUTE
from eventpulse.operators.joins import union_all
from eventpulse.operators.windows import SlidingWindowSpec, aggregate_sliding_windows
from eventpulse.sources.tables import Table, by_day
from eventpulse.sources.topics import TOPICS, Topic
from eventpulse.sources.warehouse import Warehouse
from eventpulse.streaming.runner import StreamRunner, run_available_now

HEARTBEATS = Table(
    "topic_heartbeats",
    {
        "minute_start": "TIMESTAMP",
        "topic": "STRING",
        "messages": "BIGINT",
        "is_silent": "BOOLEAN",
    },
    by_day("minute_start"),
)

# A topic whose consumer lags the others by more than this delay is also flagged as silent.
_HEARTBEAT_WINDOW_SPEC = SlidingWindowSpec(length=MINUTE, slide=MINUTE, delay=MINUTE)


def compute_heartbeats(records_by_topic: Mapping[Topic, DataFrame]) -> DataFrame:
    """Count each topic's raw records for every minute in which any topic has data."""
    arrivals = union_all(
        records.select("broker_ts", F.lit(topic.name).alias("topic"))
        for topic, records in records_by_topic.items()
    )
    counts = [
        F.struct(
            F.lit(topic.name).alias("topic"),
            F.count_if(F.col("topic") == topic.name).alias("messages"),
        )
        for topic in records_by_topic
    ]
    watermarked = _HEARTBEAT_WINDOW_SPEC.watermarked(arrivals, "broker_ts")
    return (
        aggregate_sliding_windows(
            watermarked,
            "broker_ts",
            _HEARTBEAT_WINDOW_SPEC,
            [F.array(*counts).alias("beats")],
        )
        .select(F.col("window_start").alias("minute_start"), F.inline("beats"))
        .withColumn("is_silent", F.col("messages") == 0)
    )


def start_heartbeats(runner: StreamRunner) -> None:
    """Append each topic's per-minute message counts, including zeros, to ``topic_heartbeats``."""
    records_by_topic = {topic: runner.records(topic, HEARTBEATS) for topic in TOPICS}
    runner.append(HEARTBEATS, compute_heartbeats(records_by_topic))


def topic_heartbeat_stream(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream per-minute message counts, flagging topics that are silent while others are active."""
    return run_available_now(start_heartbeats, spark, data, warehouse).read(HEARTBEATS)
