"""Per-service error baselines, using iterative sigma clipping to exclude outage minutes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpulse.operators.baselines import EXACT_DECIMAL_TYPE
from eventpulse.plans.reliability.services import count_errors_by_minute
from eventpulse.sources.recorded import EventStore, read_events
from eventpulse.sources.topics import ERRORS

CLIP_STDDEVS = 3


def compute_clipped_baselines(errors: DataFrame) -> DataFrame:
    """Compute per-service baselines, clipping minutes above mean + 3 sigma until convergence.

    Clipping only removes the highest counts, so the retained data is always a prefix of the sorted
    histogram of counts. Running sums give the moments of every prefix, and a single descending scan
    performs all clipping passes. The histogram stays small: ``n`` errors produce at most
    ``sqrt(2 n)`` distinct counts.
    """
    cumulative_window = Window.partitionBy("service_name").orderBy("errors")
    error_count = F.col("errors").cast(EXACT_DECIMAL_TYPE)
    minute_count = F.col("count")
    prefix_stats = F.struct(
        error_count.alias("top"),
        F.sum(minute_count).over(cumulative_window).alias("n"),
        F.sum(minute_count * error_count).over(cumulative_window).alias("total"),
        F.sum(minute_count * error_count * error_count)
        .over(cumulative_window)
        .alias("squares"),
    )
    unclipped_stats = F.col("parts")[0]
    final_state = F.aggregate(
        "parts",
        _clipping_state(unclipped_stats, F.lit(0), F.lit(False)),
        _clipping_step,
    )
    clipped_df = (
        count_errors_by_minute(errors)
        .groupBy("service_name", "errors")
        .count()
        .select("service_name", prefix_stats.alias("part"))
        .groupBy("service_name")
        .agg(F.sort_array(F.collect_list("part"), asc=False).alias("parts"))
        .select(
            "service_name",
            unclipped_stats["n"].alias("minutes"),
            F.inline(F.array(final_state)),
        )
    )
    retained_stats = F.col("kept")
    mean = retained_stats["total"].cast("double") / retained_stats["n"]
    stddev = (
        F.sqrt(_scaled_variance(retained_stats).cast("double")) / retained_stats["n"]
    )
    return clipped_df.select(
        "service_name",
        "minutes",
        retained_stats["n"].alias("kept_minutes"),
        F.col("passes").alias("rounds"),
        mean.alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        (mean + CLIP_STDDEVS * stddev).alias("threshold"),
    )


def _clipping_state(
    retained_stats: Column, passes: Column, has_converged: Column
) -> Column:
    return F.struct(
        retained_stats.alias("kept"),
        passes.alias("passes"),
        has_converged.alias("is_over"),
    )


def _clipping_step(so_far: Column, part: Column) -> Column:
    """Update the clipping state ``so_far`` with the next smaller histogram prefix, ``part``.

    The current pass skips prefixes whose maximum count is an outlier. The first retained prefix
    starts a new pass; if that pass finds no outliers in it, clipping has converged.
    """
    is_skipped = so_far["is_over"] | _is_outlier(part["top"], so_far["kept"])
    passes = so_far["passes"] + (part["n"] < so_far["kept"]["n"]).cast("int")
    next_state = _clipping_state(part, passes, ~_is_outlier(part["top"], part))
    return F.when(is_skipped, so_far).otherwise(next_state)


def _is_outlier(error_count: Column, part: Column) -> Column:
    """Test for a high outlier using integers, so a count exactly at the threshold is retained."""
    excess = part["n"] * error_count - part["total"]
    return (excess > 0) & (excess * excess > CLIP_STDDEVS**2 * _scaled_variance(part))


def _scaled_variance(part: Column) -> Column:
    return part["n"] * part["squares"] - part["total"] * part["total"]


def error_baselines_clipped(spark: SparkSession, data: EventStore) -> DataFrame:
    """Return each service's baseline errors per minute and alert threshold, excluding outages.

    Without clipping, each outage would inflate the mean and standard deviation and mask the next.
    """
    return compute_clipped_baselines(read_events(spark, data, ERRORS))
