"""Approximate and exact quantiles that avoid collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpulse.operators.ordered import magnitude_block, with_running_totals

# The relative rank error of an approximate quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000


def approximate_quantiles(value_col: str, **quantiles: float) -> list[Column]:
    """Return an aggregate per ``name=quantile``, all from one mergeable sketch of bounded size."""
    estimates = F.percentile_approx(value_col, list(quantiles.values()), _RANK_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def compute_exact_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Compute per-key summary statistics and exact percentiles of a column of finite numbers.

    The result has ``value_count``, ``mean_value``, ``max_value`` and, for each ``name=p``, the
    value at rank ``ceiling(p / 100 * value_count)`` in ascending order. Duplicate values are
    counted before the shuffle, and ranks come from a running sum of those counts.
    """
    if not all(0 < percentile <= 100 for percentile in percentiles.values()):
        raise ValueError("A percentile must be above 0 and at most 100.")
    ranked_df = with_running_totals(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("copies")),
        keys,
        value_col,
        magnitude_block(value_col),
        running={"reached": (F.sum, "copies")},
        overall={"total": (F.sum, "copies")},
    )
    value = F.col(value_col)
    cumulative_count = F.col("reached")
    total_count = F.col("total")
    return ranked_df.groupBy(*keys).agg(
        F.sum("copies").alias("value_count"),
        (F.sum(value * F.col("copies")) / F.sum("copies")).alias("mean_value"),
        F.max(value).alias("max_value"),
        *(
            F.min(
                F.when(100 * cumulative_count >= percentile * total_count, value)
            ).alias(name)
            for name, percentile in percentiles.items()
        ),
    )
