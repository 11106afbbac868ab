"""Detect anomalies in hourly page clicks against a time-of-day baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.clock import HOUR, time_bucket_index, time_bucket_start
from eventpulse.functions.text import page_of
from eventpulse.sources.recorded import EventStore, read_events
from eventpulse.sources.topics import CLICKS

BASELINE_DAYS = 7
MIN_BASELINE_DAYS = 3
THRESHOLD_SPREADS = 5


def classify_page_hours(clicks: DataFrame) -> DataFrame:
    """Classify each page's hourly clicks, even if zero, against that hour on the prior seven days.

    ``typical`` is the median of the baseline hours that had clicks and ``spread`` is their median
    absolute deviation, which makes the thresholds robust to a single past sale or outage.
    """
    source_hour = F.col("counted")
    hour = F.col("hour")
    count = F.col("count")
    last_hour = clicks.select(time_bucket_index(F.max("click_ts"), HOUR)).scalar()
    # Explode each hourly count to its own hour and to the later hours whose baseline includes it.
    hourly_counts = (
        clicks.filter(F.isnotnull("click_ts"))
        .groupBy(
            page_of("url").alias("page"),
            time_bucket_index("click_ts", HOUR).alias("counted"),
        )
        .count()
        .withColumn(
            "hour",
            F.explode(
                F.sequence(source_hour, source_hour + 24 * BASELINE_DAYS, F.lit(24))
            ),
        )
        .groupBy("page", hour)
        .agg(
            F.sum(F.when(hour == source_hour, count).otherwise(0)).alias("click_count"),
            F.collect_list(F.when(hour > source_hour, count)).alias("peers"),
        )
        .filter((F.size("peers") >= MIN_BASELINE_DAYS) & (hour <= last_hour))
    )
    baseline_median = F.col("typical")
    deviation = F.col("click_count") - baseline_median
    threshold = THRESHOLD_SPREADS * F.greatest("spread", F.lit(1))
    label = (
        F.when(deviation > threshold, "high")
        .when(deviation < -threshold, "low")
        .otherwise("normal")
    )
    return (
        hourly_counts.withColumn("typical", _median(F.col("peers")))
        .withColumn(
            "spread",
            _median(F.transform("peers", lambda x: F.abs(x - baseline_median))),
        )
        .withColumns({"hour_start": time_bucket_start(hour, HOUR), "verdict": label})
        .select("page", "hour_start", "click_count", "typical", "spread", "verdict")
    )


def _median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    size = F.size(values)
    lower, upper = (F.get(sorted_values, (n / 2).cast("int")) for n in (size - 1, size))
    return (lower + upper) / 2


def traffic_seasonal_anomalies(spark: SparkSession, data: EventStore) -> DataFrame:
    """Classify each page's hourly clicks against the same hour on previous days.

    This accounts for daily seasonality, which a moving average would flag every morning and evening.
    """
    return classify_page_hours(read_events(spark, data, CLICKS))
