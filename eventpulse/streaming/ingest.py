"""Ingestion streams: one typed row per message, including late, duplicate and malformed ones."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventpulse.sources.tables import CHANGES, DETAIL_TABLES, RECORD_TABLES
from eventpulse.sources.topics import CLICKS, ERRORS, ORDERS, TOPICS, Topic
from eventpulse.sources.warehouse import Warehouse
from eventpulse.streaming.runner import StreamRunner, run_available_now


def start_details(runner: StreamRunner, topic: Topic) -> None:
    """Append the decoded messages of ``topic`` to its detail table, with no shuffle or state."""
    table = DETAIL_TABLES[topic]
    runner.append(table, runner.events(topic, table))


def start_archive(runner: StreamRunner) -> None:
    """Archive the raw records and the change feed for audits, repairs and replays."""
    for topic in TOPICS:
        runner.append(RECORD_TABLES[topic], runner.records(topic, RECORD_TABLES[topic]))
    runner.append(CHANGES, runner.broker.subscribe_changes())


def orders_ingest(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the order topic into ``orders_processed``, adding each order's total.

    No rows are filtered out, so the metrics can always be rebuilt from this table.
    """
    return _ingest(ORDERS, spark, data, warehouse)


def clicks_ingest(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the click topic into ``clicks_processed``, the source table for traffic reports."""
    return _ingest(CLICKS, spark, data, warehouse)


def errors_ingest(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the error topic into ``errors_processed`` without truncating stack traces."""
    return _ingest(ERRORS, spark, data, warehouse)


def _ingest(
    topic: Topic, spark: SparkSession, data: str, warehouse: Warehouse | None
) -> DataFrame:
    warehouse = run_available_now(
        partial(start_details, topic=topic), spark, data, warehouse
    )
    return warehouse.read(DETAIL_TABLES[topic])
