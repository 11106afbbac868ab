"""Merge late events that arrived after their windows closed into the stored metrics."""

from __future__ import annotations

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.clock import to_micros, micros_between
from eventpulse.functions.money import is_finite
from eventpulse.operators.joins import join_lookup, union_all
from eventpulse.operators.windows import aggregate_sliding_windows
from eventpulse.plans.maintenance.backfill import recompute_windows, upsert_windows
from eventpulse.plans.metrics import ERROR_METRIC, METRICS, Metric
from eventpulse.session import materialize
from eventpulse.sources.recorded import EventStore, read_records, read_timeline
from eventpulse.sources.tables import ERROR_WINDOWS, Table
from eventpulse.sources.timeline import Timeline
from eventpulse.sources.topics import ERRORS, decode
from eventpulse.sources.warehouse import Warehouse
from eventpulse.streaming.monitor import start_monitor
from eventpulse.streaming.runner import run_available_now

REPAIRED_ERROR_WINDOWS = Table(
    "errors_per_minute_repaired",
    {**ERROR_WINDOWS.columns, "late_count": "BIGINT", "action": "STRING"},
    ERROR_WINDOWS.partitioning,
)
_MERGE_KEYS = ("window_start", *ERROR_METRIC.keys)


def count_errors_by_lateness(messages: DataFrame) -> DataFrame:
    """Compute the error metric over decoded ``messages``, additionally grouped by ``is_late``.

    A message is late if the lag from its event time to its broker time exceeds the watermark delay.
    """
    window_spec = ERROR_METRIC.windows
    lag_micros = micros_between("error_ts", "broker_ts")
    flagged_messages = messages.withColumn(
        "is_late", lag_micros > to_micros(window_spec.delay)
    )
    group_keys = [*ERROR_METRIC.keys, "is_late"]
    return aggregate_sliding_windows(
        flagged_messages, "error_ts", window_spec, ERROR_METRIC.measures(), group_keys
    )


def write_on_time_counts(warehouse: Warehouse, counts: DataFrame) -> None:
    """Upsert the on-time ``counts`` as baseline rows with no late-event correction."""
    baseline_counts = counts.withColumns(
        {"late_count": F.lit(0), "action": F.lit("kept")}
    )
    warehouse.upsert(REPAIRED_ERROR_WINDOWS, baseline_counts, _MERGE_KEYS)


def merge_late_counts(warehouse: Warehouse, counts: DataFrame) -> None:
    """Merge the ``counts`` of all late messages into the stored windows, inserting missing windows.

    A window's previous correction is replaced rather than accumulated, so the merge is idempotent.
    """
    table = REPAIRED_ERROR_WINDOWS
    on_time_counts = (
        warehouse.read(table, warehouse.partitions_of(table, counts))
        .filter(F.col("action") != "inserted")
        .select(
            *_MERGE_KEYS, (F.col("error_count") - F.col("late_count")).alias("on_time")
        )
    )
    late_counts = counts.withColumnRenamed("error_count", "late_count")
    corrected_counts = join_lookup(
        late_counts, on_time_counts, _MERGE_KEYS, "left"
    ).withColumns(
        {
            "error_count": F.col("late_count") + F.coalesce("on_time", F.lit(0)),
            "action": F.when(F.isnull("on_time"), "inserted").otherwise("updated"),
        }
    )
    warehouse.upsert(table, corrected_counts, _MERGE_KEYS)


def error_windows_late_repair(
    spark: SparkSession, data: EventStore, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the error windows for on-time messages, then merge in the late messages.

    Errors mostly arrive late during outages, when the counts matter most. ``action`` records
    whether a row was ``kept``, ``updated`` or ``inserted``. If the warehouse has a streaming error
    metric table, the changed rows are also upserted into it.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    messages = decode(
        read_records(spark, data, ERRORS), ERRORS, only=ERROR_METRIC.fields
    )
    counts = materialize(count_errors_by_lateness(messages))
    write_on_time_counts(warehouse, counts.filter("NOT is_late"))
    merge_late_counts(warehouse, counts.filter("is_late"))
    repaired_windows = warehouse.read(REPAIRED_ERROR_WINDOWS)
    if warehouse.is_streamed(ERROR_WINDOWS):
        changed_windows = repaired_windows.filter(F.col("action") != "kept")
        upsert_windows(
            warehouse, ERROR_METRIC, changed_windows, Timeline(messages, "error_ts")
        )
    return repaired_windows


def repair_metric(
    warehouse: Warehouse, metric: Metric, day: date | None = None
) -> DataFrame:
    """Recompute closed windows from the detail table; upsert and return changed or missing ones."""
    spark, table = warehouse.spark, metric.table
    measures = [
        name for name in table.columns if name not in ("window_end", *table.key)
    ]

    def matches_stored(measure: str) -> Column:
        # Compare with a tolerance, as floating-point revenue sums depend on the order of addition.
        new = F.col(measure)
        old = F.col("written")[measure]
        return new.eqNullSafe(old) | (
            F.abs(new - old) < 1e-9 * (1 + F.abs(new))
        ) & is_finite(new)

    last_closed_end = metric.last_closed_end(
        read_timeline(spark, warehouse, metric.topic)
    )
    recomputed_windows = recompute_windows(spark, warehouse, metric, metric.over, day)
    closed_windows = recomputed_windows.filter(F.col("window_end") <= last_closed_end)
    stored_windows = (
        warehouse.read_days(table, day, day) if day else warehouse.read(table)
    )
    stored_windows = stored_windows.select(
        *table.key, F.struct(*measures).alias("written")
    )
    is_match = reduce(
        operator.and_, map(matches_stored, measures), F.isnotnull("written")
    )
    corrections = materialize(
        join_lookup(closed_windows, stored_windows, table.key, "left").filter(
            ~is_match.eqNullSafe(True)
        )
    )
    if not corrections.isEmpty():
        warehouse.upsert(table, corrections, table.key)
    return corrections


def live_metrics_repair(
    spark: SparkSession,
    data: str | Warehouse,
    warehouse: Warehouse | None = None,
    day: date | None = None,
) -> DataFrame:
    """Apply late-event corrections to the three live metric tables for one ``day`` or all days.

    The streams can keep running, and the dashboard shows the corrections on its next refresh. Open
    windows, detail tables and alerts are not modified. If ``data`` is a directory, the application
    runs on it first. Returns the number of updated and inserted rows, so a second repair reports
    zeros.
    """
    live_warehouse = (
        data
        if isinstance(data, Warehouse)
        else run_available_now(start_monitor, spark, data, warehouse)
    )
    return union_all(
        repair_metric(live_warehouse, metric, day).agg(
            F.lit(metric.table.name).alias("metric_table"),
            F.count("written").alias("updated_rows"),
            F.count_if(F.isnull("written")).alias("inserted_rows"),
        )
        for metric in METRICS
    )
