"""Order status history (SCD Type 2) and time-in-status statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.clock import seconds_between
from eventpulse.operators.quantiles import compute_exact_distribution
from eventpulse.operators.runs import collapse_runs
from eventpulse.operators.skew import (
    deduplicate_and_choose_blocks,
    apply_with_skew_split,
)
from eventpulse.plans.orderdb.changes import SNAPSHOT_READ, status_after
from eventpulse.sources.recorded import EventStore, read_changes
from eventpulse.sources.tables import Table, by_id_range
from eventpulse.sources.warehouse import Warehouse

# Partitioned by order ID rather than date: a late-arriving change can affect any version of an order.
STATUS_HISTORY = Table(
    "order_status_history",
    {
        "order_id": "STRING",
        "version_no": "INT",
        "status": "STRING",
        "valid_from": "TIMESTAMP",
        "valid_to": "TIMESTAMP",
        "is_current": "BOOLEAN",
        "changes": "BIGINT",
    },
    by_id_range("order_id"),
)


def build_status_versions(changes: DataFrame) -> DataFrame:
    """Collapse each order's consecutive same-status changes, in log order, into one version.

    Deletes get the status ``DELETED``. In addition to the history table's columns, the result has
    ``opened_by`` (the operation that opened the version) and ``next_status``.
    """

    def collapse_status_runs(df: DataFrame, is_skewed: bool) -> DataFrame:
        df, block = deduplicate_and_choose_blocks(
            df, is_skewed, ["order_id"], ["change_seq"]
        )
        return collapse_runs(
            df, ["order_id"], "change_seq", block, "status", ["op", "changed_at"]
        )

    status = status_after().alias("status")
    statuses = changes.select("order_id", "change_seq", "op", "changed_at", status)
    return apply_with_skew_split(statuses, "order_id", collapse_status_runs).select(
        "order_id",
        F.col("run_no").cast("int").alias("version_no"),
        F.col("head.status").alias("status"),
        F.col("head.changed_at").alias("valid_from"),
        F.col("next_head.changed_at").alias("valid_to"),
        F.isnull("next_head").alias("is_current"),
        F.col("length").alias("changes"),
        F.col("head.op").alias("opened_by"),
        F.col("next_head.status").alias("next_status"),
    )


def get_closed_versions(versions: DataFrame) -> DataFrame:
    """Return the closed versions with their duration in ``seconds``.

    Versions opened by a snapshot read are excluded because their start time is unknown.
    """
    closed = versions.filter(
        ~F.col("is_current") & (F.col("opened_by") != SNAPSHOT_READ)
    )
    return closed.withColumn("seconds", seconds_between("valid_from", "valid_to"))


def summarize_status_durations(versions: DataFrame) -> DataFrame:
    """Compute exact duration statistics of closed versions for each status transition."""
    closed = get_closed_versions(versions)
    return compute_exact_distribution(
        closed, ["status", "next_status"], "seconds", p50=50, p95=95
    ).select(
        F.col("status").alias("from_status"),
        F.col("next_status").alias("to_status"),
        F.col("value_count").alias("transitions"),
        F.col("mean_value").alias("mean_seconds"),
        F.col("p50").alias("median_seconds"),
        F.col("p95").alias("p95_seconds"),
        F.col("max_value").alias("max_seconds"),
    )


def order_status_history(
    spark: SparkSession, data: EventStore, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write ``order_status_history``, with one validity interval per status version of an order.

    The table supports point-in-time queries; the source database keeps only the current status.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    versions = build_status_versions(read_changes(spark, data))
    warehouse.replace_partitions(
        STATUS_HISTORY, versions, sort_by=["order_id", "version_no"]
    )
    return warehouse.read(STATUS_HISTORY)


def order_status_durations(spark: SparkSession, data: EventStore) -> DataFrame:
    """Report how long orders spend in each status, to monitor fulfilment speed."""
    return summarize_status_durations(build_status_versions(read_changes(spark, data)))
