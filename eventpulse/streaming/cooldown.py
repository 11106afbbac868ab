"""Fatal error notices, rate-limited to one per service per cooldown period.

Which error triggers a notice depends on the exact time of the previous notice, so each service must
be scanned sequentially. To keep an error burst from overloading that task, each batch is first
pre-aggregated into 100 ms buckets (the ``cell`` column). A first pass finds the buckets in which a
cooldown may end. Only those are expanded to individual timestamps for the second, exact pass. A
large backlog is processed in event-time spans, which bounds the number of buckets a task holds for
one service.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.clock import (
    HOUR,
    MILLISECOND,
    MINUTE,
    to_micros,
    time_bucket_index,
)
from eventpulse.operators.joins import join_lookup
from eventpulse.session import cached, register_pickle_by_value
from eventpulse.sources.tables import Table, by_day
from eventpulse.sources.topics import POSITION_KEYS, to_ddl_schema
from eventpulse.sources.warehouse import Warehouse
from eventpulse.streaming.alerts import read_alert_stream
from eventpulse.streaming.carry import BatchStateTable
from eventpulse.streaming.runner import StreamRunner, run_available_now

register_pickle_by_value(__name__)

NOTICES = Table(
    "alert_notices",
    {
        "service_name": "STRING",
        "alert_timestamp": "TIMESTAMP",
        "error_id": "STRING",
        "held_back": "BIGINT",
    },
    by_day("alert_timestamp"),
)
# Per service: the last notice time in epoch microseconds and the number of errors suppressed since.
_COOLDOWN_STATE_COLUMNS = {
    "service_name": "STRING",
    "at": "BIGINT",
    "held_back": "BIGINT",
}
COOLDOWN_STATE = BatchStateTable("alert_waits", _COOLDOWN_STATE_COLUMNS)
# Intermediate cooldown state passed between the spans of a single batch.
SPAN_COOLDOWN_STATE = BatchStateTable("alert_span_waits", _COOLDOWN_STATE_COLUMNS)

_BUCKET_DURATION = 100 * MILLISECOND
_RESULT_COLUMNS = {
    "service_name": "STRING",
    "at": "BIGINT",
    "error_id": "STRING",
    "held_back": "BIGINT",
    "is_notice": "BOOLEAN",
}


def count_errors_by_timestamp(fatal: DataFrame) -> DataFrame:
    """Count errors per service and timestamp, keeping the first ID by partition and offset."""
    return (
        fatal.groupBy("service_name", F.unix_micros("error_ts").alias("at"))
        .agg(
            F.min_by("error_id", F.struct(*POSITION_KEYS)).alias("error_id"),
            F.count("*").alias("errors"),
        )
        .withColumn(
            "cell", time_bucket_index(F.timestamp_micros("at"), _BUCKET_DURATION)
        )
    )


def apply_cooldown(
    error_counts: DataFrame, state: DataFrame, cooldown: timedelta
) -> DataFrame:
    """Apply the cooldown to a batch's :func:`count_errors_by_timestamp` output in event-time order.

    The result contains the new notices, flagged with ``is_notice``, plus one row per service with
    its updated ``state``.
    """
    period = to_micros(cooldown)
    state_by_service = state.groupBy("service_name")
    boundary_buckets = (
        error_counts.groupBy("service_name", "cell")
        .agg(F.min("at").alias("earliest"), F.max("at").alias("latest"))
        .groupBy("service_name")
        .cogroup(state_by_service)
        .applyInPandas(
            lambda buckets, wait: _find_boundary_buckets(buckets, wait, period),
            "service_name STRING, cell BIGINT, is_contested BOOLEAN",
        )
    )
    return (
        join_lookup(error_counts, boundary_buckets, ["service_name", "cell"], "left")
        .withColumn("instant", F.when(F.col("is_contested"), F.col("at")))
        .groupBy("service_name", "cell", "instant")
        .agg(
            F.min("at").alias("earliest"),
            F.min_by("error_id", "at").alias("error_id"),
            F.sum("errors").alias("errors"),
        )
        .groupBy("service_name")
        .cogroup(state_by_service)
        .applyInPandas(
            lambda key, groups, wait: _scan_for_notices(key[0], groups, wait, period),
            to_ddl_schema(_RESULT_COLUMNS),
        )
        .withColumn("alert_timestamp", F.timestamp_micros("at"))
    )


def _find_boundary_buckets(
    buckets: pd.DataFrame, wait: pd.DataFrame, period: int
) -> pd.DataFrame:
    """Find a service's buckets in which a cooldown may end between two errors.

    The scan tracks lower and upper bounds on the end time of each cooldown.
    """
    buckets = buckets.sort_values("cell")
    earliest = buckets["earliest"].to_numpy()
    latest = buckets["latest"].to_numpy()
    is_boundary = np.zeros(len(buckets), dtype=bool)
    min_end = max_end = (
        wait["at"].iloc[0] + period if len(wait) else np.iinfo(np.int64).min
    )
    while (low := latest.searchsorted(min_end)) < len(buckets):
        high = min(latest.searchsorted(max_end), len(buckets) - 1)
        is_boundary[low : earliest.searchsorted(max_end)] = True
        min_end = max(min_end, earliest[low]) + period
        max_end = (
            earliest[high] if max_end <= earliest[high] else latest[high]
        ) + period
    is_boundary &= earliest < latest
    return buckets.loc[is_boundary, ["service_name", "cell"]].assign(is_contested=True)


def _scan_for_notices(
    service: str | None, groups: pd.DataFrame, wait: pd.DataFrame, period: int
) -> pd.DataFrame:
    """Return a service's notices and updated state. No cooldown may end inside an error group."""
    groups = groups.sort_values("earliest")
    times = groups["earliest"].to_numpy()
    error_ids = groups["error_id"].to_numpy()
    errors_before = np.concatenate(
        [[0], groups["errors"].to_numpy(dtype=np.int64).cumsum()]
    )
    notified_at, suppressed_count = (
        wait[["at", "held_back"]].iloc[0] if len(wait) else (None, 0)
    )
    reported_count = -suppressed_count
    rows = []
    index = 0 if notified_at is None else times.searchsorted(notified_at + period)
    while index < len(times):
        notified_at = times[index]
        suppressed_count = errors_before[index] - reported_count
        rows.append((service, notified_at, error_ids[index], suppressed_count, True))
        reported_count = errors_before[index] + 1
        index = times.searchsorted(notified_at + period)
    rows.append((service, notified_at, None, errors_before[-1] - reported_count, False))
    return pd.DataFrame(rows, columns=list(_RESULT_COLUMNS))


def build_span_filters(error_counts: DataFrame, most_cells: int) -> list[Column]:
    """Build filters that split ``error_counts`` into spans of consecutive hours.

    Each span has at most ``most_cells`` buckets per service, unless a single hour exceeds that.
    """
    hour = time_bucket_index(F.timestamp_micros("at"), HOUR)
    bucket_counts = error_counts.groupBy(hour.alias("hour"), "service_name").agg(
        F.count_distinct("cell").alias("cells")
    )
    cutoff_filters, span_size = [F.lit(False)], 0
    for hour_index, num_buckets in sorted(
        bucket_counts.groupBy("hour").max("cells").collect()
    ):
        if span_size and span_size + num_buckets > most_cells:
            cutoff_filters.append(hour < hour_index)
            span_size = 0
        span_size += num_buckets
    return [
        ~before_start & before_end
        for before_start, before_end in pairwise([*cutoff_filters, F.lit(True)])
    ]


def write_notices(
    warehouse: Warehouse,
    fatal: DataFrame,
    batch_no: int,
    cooldown: timedelta,
    span_cells: int = 100_000,
) -> None:
    """Idempotently write one batch's notices and updated cooldown state."""
    with cached(count_errors_by_timestamp(fatal)) as error_counts:
        span_filters = build_span_filters(error_counts, span_cells)
        span_states = [
            (SPAN_COOLDOWN_STATE, span_no) for span_no in range(len(span_filters) - 1)
        ]
        transitions = pairwise(
            [(COOLDOWN_STATE, batch_no - 1), *span_states, (COOLDOWN_STATE, batch_no)]
        )
        for in_span, ((source, source_no), (target, target_no)) in zip(
            span_filters, transitions
        ):
            state = source.left_by(warehouse, source_no)
            with cached(
                apply_cooldown(error_counts.where(in_span), state, cooldown)
            ) as result:
                notices = result.where("is_notice")
                warehouse.append_missing(
                    NOTICES, notices, ["service_name", "alert_timestamp"]
                )
                target.leave(warehouse, target_no, result.where(~F.col("is_notice")))


def start_notices(runner: StreamRunner, cooldown: timedelta = 10 * MINUTE) -> None:
    """Append notices to ``alert_notices``, each with the number of errors suppressed before it.

    A notice is emitted in the batch in which its error arrives. Suppressed errors, including late
    ones, don't extend the cooldown.
    """
    if cooldown <= timedelta(0):
        raise ValueError("The cooldown must be positive.")
    fatal = (
        read_alert_stream(runner, NOTICES)
        .where(F.isnotnull("error_ts"))
        .select(*POSITION_KEYS, "service_name", "error_id", "error_ts")
    )
    runner.each_batch(NOTICES, fatal, partial(write_notices, cooldown=cooldown))


def alert_cooldown_stream(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream fatal error notices, limited to one per service every ten minutes.

    An outage raises thousands of alerts, so use this table for on-call paging.
    """
    return run_available_now(start_notices, spark, data, warehouse).read(NOTICES)
