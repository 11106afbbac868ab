"""Publish stored events as JSON messages to feed the streams or replay a time range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.operators.joins import union_all
from eventpulse.session import new_scratch_path
from eventpulse.sources.brokers import Broker, FolderBroker
from eventpulse.sources.recorded import EventStore, read_events, read_records
from eventpulse.sources.topics import CLICKS, ERRORS, ORDERS, TOPICS, Topic, encode

# Payload field of each topic to include in the summary alongside the event ID and timestamp.
_DETAIL_FIELDS = {ORDERS: "status", CLICKS: "url", ERRORS: "error_message"}


def publish_events(spark: SparkSession, data: EventStore, broker: Broker) -> None:
    """Publish every stored order, click and error to its topic. Tasks write without a shuffle."""
    for topic in TOPICS:
        broker.publish(topic, encode(read_events(spark, data, topic), topic))


def events_publish(
    spark: SparkSession, data: EventStore, destination: str | None = None
) -> DataFrame:
    """Publish stored events to topics in the ``destination`` directory and list the messages."""
    destination = destination or new_scratch_path(spark, "topics")
    publish_events(spark, data, FolderBroker(spark, destination))
    return union_all(
        _summarize_records(read_records(spark, destination, topic), topic)
        for topic in TOPICS
    )


def _summarize_records(records: DataFrame, topic: Topic) -> DataFrame:
    fields = F.json_tuple(
        "value", topic.id_column, topic.time_field, _DETAIL_FIELDS[topic]
    )
    return records.select(
        F.lit(topic.name).alias("topic"),
        "value",
        fields.alias("event_id", "time_text", "detail"),
    )
