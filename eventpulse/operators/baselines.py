"""Rolling sums, means and standard deviations of series with at most one row per key and minute.

``minute`` is an integer minute index. Missing minutes count as 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Fits any 64-bit integer and keeps products exact.
EXACT_DECIMAL_TYPE = "decimal(19, 0)"

_MINUTES_PER_BLOCK = 1440


def with_rolling_aggregates(
    series: DataFrame,
    keys: Sequence[str],
    rolling_specs: Mapping[str, tuple[Column, int, int]],
) -> DataFrame:
    """Add a rolling aggregate column for each ``name: (aggregate, start, end)`` entry.

    ``start`` and ``end`` are inclusive offsets from the row's minute, so ``-4, 0`` is the last five
    minutes. Windows are partitioned by day, and each partition also receives the lookback rows
    from the previous day.
    """
    lookback = -min(start for _, start, _ in rolling_specs.values())
    block_size = max(_MINUTES_PER_BLOCK, lookback)
    minute = F.col("minute")
    block_starts = F.sequence(
        minute - F.pmod(minute, block_size), minute + lookback, F.lit(block_size)
    )
    block_window = Window.partitionBy("_base", *keys).orderBy(minute)
    rolling_columns = {
        name: aggregate.over(block_window.rangeBetween(start, end))
        for name, (aggregate, start, end) in rolling_specs.items()
    }
    return (
        series.withColumn("_base", F.explode(block_starts))
        .withColumns(rolling_columns)
        .filter(minute >= F.col("_base"))
        .drop("_base")
    )


def with_baseline(
    series: DataFrame, keys: Sequence[str], value_col: str, window_minutes: int
) -> DataFrame:
    """Add statistics of the integer ``value_col`` over the preceding ``window_minutes`` minutes.

    Adds ``baseline_mean``, the sample standard deviation ``baseline_stddev``, ``baseline_minutes``
    (minutes with a value), and the exact sums used by :func:`deviates_from_baseline`.
    """
    decimal_value = F.coalesce(value_col, F.lit(0)).cast(EXACT_DECIMAL_TYPE)
    moments = {
        "baseline_minutes": F.count(value_col),
        "_sum": F.sum(value_col),
        "_squares": F.sum("_square"),
    }
    moments_df = with_rolling_aggregates(
        series.withColumn("_square", decimal_value * decimal_value),
        keys,
        {name: (moment, -window_minutes, -1) for name, moment in moments.items()},
    )
    total = F.coalesce("_sum", F.lit(0)).cast(EXACT_DECIMAL_TYPE)
    scaled_variance = window_minutes * F.coalesce("_squares", F.lit(0)) - total * total
    return moments_df.select(
        *series.columns,
        "baseline_minutes",
        (window_minutes * decimal_value - total).alias("scaled_excess"),
        scaled_variance.alias("scaled_variance"),
        (total.cast("double") / window_minutes).alias("baseline_mean"),
        F.sqrt(
            scaled_variance.cast("double") / (window_minutes * (window_minutes - 1))
        ).alias("baseline_stddev"),
    )


def deviates_from_baseline(num_stddevs: int, window_minutes: int) -> Column:
    """Return whether a value is more than ``num_stddevs`` standard deviations from its baseline.

    The test is two-sided. Both sides of the inequality are squared and scaled to integers, so
    floating-point error never flags a value that is exactly at the threshold.
    """
    excess = F.col("scaled_excess")
    return (
        window_minutes - 1
    ) * excess * excess > num_stddevs**2 * window_minutes * F.col("scaled_variance")
