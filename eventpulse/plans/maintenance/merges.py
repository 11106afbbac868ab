"""Idempotently merge alerts and replayed orders into tables that may already contain some."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.clock import timestamp_literal
from eventpulse.functions.columns import all_not_null
from eventpulse.operators.joins import join_lookup
from eventpulse.plans.alerts import build_fatal_alerts, is_fatal, stable_alert_id
from eventpulse.plans.maintenance.compaction import find_mismatched_partitions
from eventpulse.sample_week import FIRST_ALERT_LOAD_END
from eventpulse.session import materialize
from eventpulse.sources.recorded import EventStore, read_events, read_records
from eventpulse.sources.tables import ALERTS, ORDERS_PROCESSED, Table
from eventpulse.sources.topics import ERRORS, ORDERS, POSITION_KEYS, decode
from eventpulse.sources.warehouse import Warehouse

MERGED_ALERTS = Table(
    "alerts_merged",
    {"alert_id": "STRING", "error_id": "STRING", **ALERTS.columns, "load_no": "INT"},
    ALERTS.partitioning,
)
RECOVERED_ORDERS = Table(
    "orders_recovered",
    {**ORDERS_PROCESSED.columns, "origin": "STRING"},
    ORDERS_PROCESSED.partitioning,
)
# Producers reuse order IDs after a restart, so the timestamp is part of the key.
_ORDER_KEY_COLUMNS = ("order_ts", "order_id")


def merge_alerts(warehouse: Warehouse, errors: DataFrame, load_no: int) -> None:
    """Insert an alert for each distinct fatal error without one; existing alerts are unchanged.

    The alert ID is a hash of the full error payload, so a redelivered error creates no new alert,
    but a different error that reuses an ``error_id`` does.
    """
    alerts = build_fatal_alerts(errors.filter(is_fatal()).distinct()).withColumns(
        {"alert_id": stable_alert_id(*ERRORS.payload), "load_no": F.lit(load_no)}
    )
    warehouse.append_missing(MERGED_ALERTS, alerts, ["alert_id"])


def deduplicate_order_messages(messages: DataFrame) -> DataFrame:
    """Keep the first message to arrive for each order, dropping those with a null key column."""
    order_struct = F.struct(*ORDERS_PROCESSED.columns)
    arrival_key = F.struct("broker_ts", *POSITION_KEYS)
    return (
        messages.filter(all_not_null(*_ORDER_KEY_COLUMNS))
        .groupBy(*_ORDER_KEY_COLUMNS)
        .agg(F.min_by(order_struct, arrival_key).alias("earliest"))
        .select("earliest.*")
    )


def sync_stored_orders(warehouse: Warehouse, source_orders: DataFrame) -> None:
    """Sync the ``stored`` rows with ``source_orders``, overwriting only partitions that differ.

    A replayed order is replaced once the same order appears in the detail table.
    """
    recovered_orders = warehouse.scan(RECOVERED_ORDERS)
    is_stored = F.col("origin") == "stored"
    stored_orders = source_orders.select(
        *ORDERS_PROCESSED.columns, F.lit("stored").alias("origin")
    )
    if recovered_orders.isEmpty():
        warehouse.replace_partitions(RECOVERED_ORDERS, stored_orders)
    elif changed_days := find_mismatched_partitions(
        ORDERS_PROCESSED, source_orders, recovered_orders.filter(is_stored).where
    ):
        partition_filter = RECOVERED_ORDERS.partitioning.is_in(changed_days)
        stored_orders = RECOVERED_ORDERS.rows_to_write(stored_orders).filter(
            partition_filter
        )
        replayed_orders = recovered_orders.filter(partition_filter & ~is_stored)
        stored_keys = stored_orders.select(*_ORDER_KEY_COLUMNS).distinct()
        unmatched_orders = materialize(
            join_lookup(replayed_orders, stored_keys, _ORDER_KEY_COLUMNS, "left_anti")
        )
        warehouse.replace_partitions(
            RECOVERED_ORDERS, stored_orders.unionByName(unmatched_orders)
        )


def replay_orders(warehouse: Warehouse, records: DataFrame) -> None:
    """Insert missing orders from the topic ``records``, reading only the affected partitions."""
    replayed_orders = deduplicate_order_messages(decode(records, ORDERS)).withColumn(
        "origin", F.lit("replayed")
    )
    warehouse.append_missing(
        RECOVERED_ORDERS, materialize(replayed_orders), _ORDER_KEY_COLUMNS
    )


def alerts_backfill_merge(
    spark: SparkSession,
    data: EventStore,
    warehouse: Warehouse | None = None,
    first_load_end: datetime = FIRST_ALERT_LOAD_END,
) -> DataFrame:
    """Load alerts for the fatal errors before ``first_load_end``, then merge in the rest.

    This backfills alerts missed while the alert stream was down. ``load_no`` identifies the load
    that inserted each row. Each load is idempotent.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    errors = read_events(spark, data, ERRORS)
    merge_alerts(
        warehouse,
        errors.filter(F.col("error_ts") < timestamp_literal(first_load_end)),
        load_no=1,
    )
    merge_alerts(warehouse, errors, load_no=2)
    return warehouse.read(MERGED_ALERTS)


def orders_replay_merge(
    spark: SparkSession, data: EventStore, warehouse: Warehouse | None = None
) -> DataFrame:
    """Recover from a lost checkpoint by merging stored orders with those found only in the topic.

    Without its checkpoint, a stream would append the whole topic again. ``origin`` distinguishes
    stored rows from replayed rows. The replay is idempotent.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    sync_stored_orders(warehouse, read_events(spark, data, ORDERS))
    replay_orders(warehouse, read_records(spark, data, ORDERS))
    return warehouse.read(RECOVERED_ORDERS)
