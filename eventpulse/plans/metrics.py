"""Definitions of the three windowed metrics shared by the streams, backfills and dashboard."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpulse.functions.clock import MINUTE, SECOND, timestamp_literal, shift_time
from eventpulse.operators.windows import (
    SlidingWindowSpec,
    aggregate_sliding_windows,
    compute_window_progress,
)
from eventpulse.session import materialize_locally
from eventpulse.sources.tables import (
    ACTIVE_USER_WINDOWS,
    ERROR_WINDOWS,
    ORDER_WINDOWS,
    Table,
)
from eventpulse.sources.timeline import Timeline
from eventpulse.sources.topics import CLICKS, ERRORS, ORDERS, Topic


@dataclass(frozen=True, eq=False)
class Metric:
    """A sliding-window aggregation over a topic's events, together with its output table.

    ``measures`` are aggregated per window and ``keys``. ``fields`` lists the required message
    fields, or is ``None`` if all are required.
    """

    table: Table
    topic: Topic
    windows: SlidingWindowSpec
    measures: Callable[[], list[Column]]
    keys: tuple[str, ...] = ()
    fields: tuple[str, ...] | None = None

    def over(self, events: DataFrame) -> DataFrame:
        """Compute the metric. A batch returns all windows; a stream emits each one as it closes."""
        time_column = self.topic.time_column
        watermarked_events = self.windows.watermarked(events, time_column)
        return aggregate_sliding_windows(
            watermarked_events, time_column, self.windows, self.measures(), self.keys
        )

    def frontier(self, events: Timeline) -> DataFrame:
        """Return one row with the latest event time, latest closed window and open window count.

        Days are scanned backward until a closed window is found; older days can't affect the result.
        """
        for recent_events in events.tails():
            progress = materialize_locally(
                compute_window_progress(recent_events, events.time, self.windows)
            )
            if not progress.filter(F.isnotnull("latest_window_end")).isEmpty():
                return progress
        return compute_window_progress(events.rows, events.time, self.windows)

    def last_closed_end(self, events: Timeline) -> Column:
        """Return the end of the latest closed window, or null, as a literal to allow scan pruning."""
        (end_micros,) = (
            self.frontier(events).select(F.unix_micros("latest_window_end")).first()
        )
        return F.timestamp_micros(F.lit(end_micros).cast("bigint"))

    def newest_closed(
        self, events: Timeline, since: datetime | None = None
    ) -> DataFrame:
        """Compute the latest metric rows that a stream over ``events`` would have written.

        Returns the latest closed window regardless of age, plus all closed windows ending at or
        after ``since``. Apart from the time column, only events from those windows onward are read.
        """
        last_end = self.last_closed_end(events)
        first_end = (
            last_end if since is None else F.least(last_end, timestamp_literal(since))
        )
        recent_events = events.since(shift_time(first_end, -self.windows.length))
        return self.over(recent_events).filter(
            F.col("window_end").between(first_end, last_end)
        )


# Window durations, slide intervals and watermark delays for the three metric tables.
_MINUTE_WINDOW_SPEC = SlidingWindowSpec(
    length=MINUTE, slide=30 * SECOND, delay=2 * MINUTE
)
_ACTIVE_USER_WINDOW_SPEC = SlidingWindowSpec(
    length=5 * MINUTE, slide=MINUTE, delay=6 * MINUTE
)

ORDER_METRIC = Metric(
    ORDER_WINDOWS,
    ORDERS,
    _MINUTE_WINDOW_SPEC,
    lambda: [
        F.count("order_id").alias("orders_count"),
        F.sum("order_total").alias("total_revenue"),
    ],
)
ACTIVE_USER_METRIC = Metric(
    ACTIVE_USER_WINDOWS,
    CLICKS,
    _ACTIVE_USER_WINDOW_SPEC,
    lambda: [F.approx_count_distinct("user_id").alias("active_users_approx")],
    fields=("user_id",),
)
ERROR_METRIC = Metric(
    ERROR_WINDOWS,
    ERRORS,
    _MINUTE_WINDOW_SPEC,
    lambda: [F.count("error_id").alias("error_count")],
    keys=("service_name", "severity"),
    fields=("error_id", "service_name", "severity"),
)
METRICS = (ORDER_METRIC, ACTIVE_USER_METRIC, ERROR_METRIC)


def get_watermark_delays(*metrics: Metric) -> dict[str, timedelta]:
    """Return each metric's watermark delay, keyed by its topic's event-time column."""
    return {metric.topic.time_column: metric.windows.delay for metric in metrics}
