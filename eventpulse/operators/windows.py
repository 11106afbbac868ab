"""Epoch-aligned sliding event-time windows with an inclusive start and exclusive end."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpulse.functions.clock import (
    format_duration,
    shift_time,
    time_bucket_index,
    time_bucket_start,
)

# Number of consecutive windows encoded in one 64-bit mask.
_WINDOWS_PER_MASK = 60


@dataclass(frozen=True)
class SlidingWindowSpec:
    """Windows of ``length`` that start every ``slide``.

    A window closes once the watermark (the latest event time minus ``delay``) reaches its end.
    """

    length: timedelta
    slide: timedelta
    delay: timedelta

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.length or self.length % self.slide:
            raise ValueError(
                "A window's length must be a positive multiple of its slide."
            )

    @property
    def overlap(self) -> int:
        """The number of windows that contain each event."""
        return self.length // self.slide

    def watermarked(self, events: DataFrame, time_col: str) -> DataFrame:
        """Apply a watermark of ``delay`` to a stream; return a batch DataFrame unchanged."""
        if not events.isStreaming:
            return events
        return events.withWatermark(time_col, format_duration(self.delay))


def aggregate_sliding_windows(
    events: DataFrame,
    time_col: str,
    window_spec: SlidingWindowSpec,
    aggregates: Sequence[Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate batch or streaming ``events`` per window and key, ignoring null timestamps."""
    window = F.window(
        time_col,
        format_duration(window_spec.length),
        format_duration(window_spec.slide),
    )
    start = F.col("window.start")
    end = F.col("window.end")
    return (
        events.groupBy(window, *keys)
        .agg(*aggregates)
        .select(start.alias("window_start"), end.alias("window_end"), "*")
        .drop("window")
    )


def count_distinct_per_window(
    events: DataFrame,
    time_col: str,
    window_spec: SlidingWindowSpec,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Compute the exact distinct count of non-null ``value_col`` values in each non-empty window.

    Window membership is encoded in a bitmask instead of duplicating each event per window. The
    only large shuffle then carries one mask per value and block of 60 windows.
    """
    mask_size = _WINDOWS_PER_MASK
    last_window = F.col("newest")
    mask_start = F.col("base")
    first_window = last_window - (window_spec.overlap - 1)
    mask_starts = F.sequence(
        first_window - F.pmod(first_window, mask_size), last_window, F.lit(mask_size)
    )
    low_bit = F.greatest(first_window - mask_start, F.lit(0)).cast("int")
    high_bit = F.least(last_window - mask_start, F.lit(mask_size - 1)).cast("int")
    masks = (
        events.filter(F.isnotnull(time_col))
        .select(
            value_col, time_bucket_index(time_col, window_spec.slide).alias("newest")
        )
        .withColumn("base", F.explode(mask_starts))
        .groupBy(value_col, mask_start)
        .agg(
            F.bit_or(_bit_mask(high_bit + 1) - _bit_mask(low_bit)).alias("mask"),
            F.sequence(F.min(low_bit), F.max(high_bit)).alias("bits"),
        )
    )
    return (
        masks.withColumn("bit", F.explode("bits"))
        .filter(F.bit_get("mask", "bit") == 1)
        .groupBy(
            time_bucket_start(mask_start + F.col("bit"), window_spec.slide).alias(
                "window_start"
            )
        )
        .agg(F.count(value_col).alias(output_col))
        .select(
            "window_start",
            shift_time("window_start", window_spec.length).alias("window_end"),
            output_col,
        )
    )


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)


def compute_window_progress(
    events: DataFrame, time_col: str, window_spec: SlidingWindowSpec
) -> DataFrame:
    """Return one row describing the watermark progress that a stream over ``events`` would reach.

    ``latest_event_ts`` is the latest event time, ``latest_window_end`` is the end of the latest
    closed non-empty window, and ``open_windows`` is the number of non-empty windows still open.
    Only the time column is read, and only the latest few slides affect the result.
    """
    slide_index = F.col("slide")
    latest_slides = (
        events.filter(F.isnotnull(time_col))
        .groupBy(time_bucket_index(time_col, window_spec.slide).alias("slide"))
        .agg(F.max(time_col).alias("newest"))
        .orderBy(slide_index.desc())
        .limit(math.ceil(window_spec.delay / window_spec.slide) + 2)
    )
    window_ends = F.flatten(
        F.collect_list(F.sequence(slide_index + 1, slide_index + window_spec.overlap))
    )
    watermark = time_bucket_index(
        shift_time("latest_event_ts", -window_spec.delay), window_spec.slide
    )
    closed_window_ends = F.filter("ends", lambda end: end <= watermark)
    return latest_slides.agg(
        F.max("newest").alias("latest_event_ts"),
        F.array_distinct(window_ends).alias("ends"),
    ).select(
        "latest_event_ts",
        time_bucket_start(F.array_max(closed_window_ends), window_spec.slide).alias(
            "latest_window_end"
        ),
        (F.size("ends") - F.size(closed_window_ends))
        .cast("bigint")
        .alias("open_windows"),
    )
