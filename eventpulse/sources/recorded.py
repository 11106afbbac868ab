"""Batch readers for recorded Parquet datasets and warehouse tables.

A data folder contains ``<name>.parquet``, a file or a directory, for each table that a job
needs: ``order_events``, ``click_events`` and ``error_events`` (typed detail rows),
``order_messages``, ``click_messages`` and ``error_messages`` (topic records), ``order_changes``,
``service_incidents`` and ``service_requests``. Schemas are declared explicitly to avoid the cost
of schema inference.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.clock import as_utc, timestamp_literal
from eventpulse.sources.tables import (
    CHANGES,
    DETAIL_TABLES,
    INCIDENTS,
    RECORD_TABLES,
    REQUESTS,
    Table,
)
from eventpulse.sources.timeline import Timeline
from eventpulse.sources.topics import Topic, to_ddl_schema
from eventpulse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Days:
    """A view of a warehouse that limits reports to the UTC dates from ``first`` to ``last``."""

    warehouse: Warehouse
    first: date
    last: date

    def read(self, table: Table) -> DataFrame:
        """Read ``table`` for this date range. Incidents are filtered by start date."""
        return self.warehouse.read_days(table, self.first, self.last)


EventStore = str | Warehouse | Days


def table_path(folder: str, table: Table) -> str:
    """Return the path of ``table`` in a data folder."""
    return f"{folder}/{table.name}.parquet"


def read_events(spark: SparkSession, store: EventStore, topic: Topic) -> DataFrame:
    """Read the stored detail rows of ``topic``, with its derived columns."""
    if isinstance(store, Warehouse | Days):
        return store.read(DETAIL_TABLES[topic])
    reader = spark.read.schema(to_ddl_schema(topic.event_columns))
    return topic.with_derived(reader.parquet(f"{store}/{topic.event}_events.parquet"))


def read_timeline(spark: SparkSession, store: EventStore, topic: Topic) -> Timeline:
    """Return a ``Timeline`` for reading only the latest detail rows of ``topic``."""
    if isinstance(store, Warehouse):
        return Timeline.of(store, DETAIL_TABLES[topic])
    return Timeline(read_events(spark, store, topic), topic.time_column)


def read_period(
    spark: SparkSession, store: EventStore, topic: Topic, start: datetime, end: datetime
) -> DataFrame:
    """Read the stored detail rows in ``[start, end)``, pruning date partitions where possible."""
    if isinstance(store, Warehouse):
        events = store.read_days(
            DETAIL_TABLES[topic], as_utc(start).date(), as_utc(end).date()
        )
    else:
        events = read_events(spark, store, topic)
    event_ts = F.col(topic.time_column)
    return events.filter(
        (event_ts >= timestamp_literal(start)) & (event_ts < timestamp_literal(end))
    )


def read_records(spark: SparkSession, store: EventStore, topic: Topic) -> DataFrame:
    """Read the raw records of ``topic``."""
    return _read(spark, store, RECORD_TABLES[topic])


def read_changes(spark: SparkSession, store: EventStore) -> DataFrame:
    """Read the order database's CDC feed."""
    return _read(spark, store, CHANGES)


def read_incidents(spark: SparkSession, store: EventStore) -> DataFrame:
    """Read the incident tickets filed by on-call engineers."""
    return _read(spark, store, INCIDENTS)


def read_requests(spark: SparkSession, store: EventStore) -> DataFrame:
    """Read the per-minute request counts reported by each service instance."""
    return _read(spark, store, REQUESTS)


def _read(spark: SparkSession, store: EventStore, table: Table) -> DataFrame:
    if isinstance(store, Warehouse | Days):
        return store.read(table)
    return spark.read.schema(table.schema).parquet(table_path(store, table))
