"""Detect sustained increases in a service's error rate with Page's cumulative sum (CUSUM).

A moving baseline adapts to a gradual increase and never flags it. CUSUM adds each minute's errors,
minus an allowance, to a sum floored at zero, so a small excess accumulates until it is detected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpulse.functions.clock import MINUTE, time_bucket_start
from eventpulse.operators.joins import join_lookup
from eventpulse.plans.reliability.services import count_errors_by_minute
from eventpulse.session import materialize
from eventpulse.sources.recorded import EventStore, read_events
from eventpulse.sources.topics import ERRORS

# A service's baseline is its mean error rate over this lookback, provided enough hours have data.
BASELINE_HOURS = 7 * 24
MIN_BASELINE_HOURS = 12
# The per-minute allowance, as a multiple of the baseline.
ALLOWANCE_FACTOR = 2
# The alarm threshold is ALARM_MINUTES' worth of baseline errors, but at least ALARM_ERRORS.
ALARM_MINUTES = 30
ALARM_ERRORS = 20
# Values are integer millionths of an error, so equality checks on running sums are exact.
_FIXED_POINT_SCALE = 1_000_000


def with_baseline_level(counts: DataFrame) -> DataFrame:
    """Add ``normal``, the baseline from preceding hours, keeping only minutes with enough history.

    Hours in which no service logged an error are excluded from the baseline.
    """
    baseline_window = Window.orderBy("hour").rangeBetween(-BASELINE_HOURS, -1)
    counts = counts.withColumn("hour", F.floor(F.col("minute") / 60))
    observed_hours = (
        counts.select("hour")
        .distinct()
        .withColumn("hours", F.count("*").over(baseline_window))
    )
    prior_errors = F.zeroifnull(
        F.sum("errors").over(baseline_window.partitionBy("service_name"))
    )
    return (
        join_lookup(counts.withColumn("before", prior_errors), observed_hours, ["hour"])
        .filter(F.col("hours") >= MIN_BASELINE_HOURS)
        .withColumn("normal", F.expr(f"before * {_FIXED_POINT_SCALE} div (60 * hours)"))
    )


def detect_level_shifts(errors: DataFrame) -> DataFrame:
    """Return the start, detection and peak minutes of each CUSUM run that reaches the threshold.

    The CUSUM equals the running sum of errors net of allowances, minus its running minimum, so it
    can be computed with window functions instead of iteration. Minutes without errors need no rows:
    they use the allowance of the next minute that has errors.
    """
    counts = materialize(
        count_errors_by_minute(errors.filter(F.isnotnull("service_name")))
    )
    running_window = Window.partitionBy("service_name").orderBy("minute")
    minute, baseline, opening_sum, cusum = map(
        F.col, ("minute", "normal", "opening", "pile")
    )
    scaled_errors = F.col("errors") * _FIXED_POINT_SCALE
    allowance = ALLOWANCE_FACTOR * baseline
    return (
        with_baseline_level(counts)
        .withColumn(
            "elapsed", F.coalesce(minute - F.lag(minute).over(running_window), F.lit(1))
        )
        .withColumn(
            "closing",
            F.sum(scaled_errors - allowance * F.col("elapsed")).over(running_window),
        )
        .withColumn("opening", F.col("closing") - scaled_errors + allowance)
        .withColumn("lowest", F.min(opening_sum).over(running_window))
        .withColumn("pile", F.col("closing") - F.col("lowest"))
        .withColumn(
            "start",
            F.max(F.when(opening_sum == F.col("lowest"), minute)).over(running_window),
        )
        .filter(
            cusum
            >= F.greatest(
                ALARM_MINUTES * baseline, F.lit(ALARM_ERRORS * _FIXED_POINT_SCALE)
            )
        )
        .groupBy("service_name", time_bucket_start("start", MINUTE).alias("started_at"))
        .agg(
            time_bucket_start(F.min(minute), MINUTE).alias("detected_at"),
            time_bucket_start(F.min_by(minute, F.struct(-cusum, minute)), MINUTE).alias(
                "peaked_at"
            ),
            (F.max(cusum) / _FIXED_POINT_SCALE).alias("excess_errors"),
        )
    )


def error_level_shifts(spark: SparkSession, data: EventStore) -> DataFrame:
    """Find periods in which a service's error rate stayed well above its baseline."""
    return detect_level_shifts(read_events(spark, data, ERRORS))
