"""Lagged cross-correlation of error counts between services.

The result is one correlation matrix per lag, so it is computed by block matrix multiplication.
Errors are pre-aggregated per service and minute. Each task then multiplies the counts of two tiles
of services for one day, and the daily products are summed. This avoids a self-join on raw errors
and keeps each task's input size independent of error volume.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.operators.baselines import EXACT_DECIMAL_TYPE
from eventpulse.operators.joins import union_all
from eventpulse.plans.reliability.services import count_errors_by_minute
from eventpulse.session import materialize, register_pickle_by_value
from eventpulse.sources.recorded import EventStore, read_events
from eventpulse.sources.topics import ERRORS

register_pickle_by_value(__name__)

_BLOCK_MINUTES = 1440
# Sentinel start minute for the block that lists every service. No real day starts at this value.
_SERVICE_LIST_BLOCK = -1


def compute_lagged_correlations(
    errors: DataFrame, max_lag: int = 5, tile_size: int = 256
) -> DataFrame:
    """Compute the Pearson correlation of error counts for each ``leader``, ``follower`` and lag.

    The sample is the minutes in which any service had an error. The correlation is null if either
    series is constant. ``joint_minutes`` counts the lag-aligned minutes in which both had errors.
    """
    valid_errors = errors.where(F.isnotnull("service_name"))
    counts = materialize(count_errors_by_minute(valid_errors).drop("fatals"))
    num_services, n = counts.agg(
        F.count_distinct("service_name"), F.count_distinct("minute")
    ).first()
    moments = _compute_lagged_moments(counts, max_lag, n)
    leaders = moments.where(F.col("lag_minutes") == 0).select(
        F.col("service_name").alias("leader"),
        F.col("total").cast("double").alias("leader_total"),
        F.col("spread").alias("leader_spread"),
    )
    followers = moments.withColumnRenamed("service_name", "follower")
    covariance = n * F.col("product") - F.col("leader_total") * F.col("total")
    correlation = F.try_divide(
        covariance, F.sqrt(F.col("leader_spread") * F.col("spread"))
    )
    return (
        _compute_lagged_products(
            counts, max_lag, tiles=max(1, math.ceil(num_services / tile_size))
        )
        .join(leaders, "leader")
        .join(followers, ["follower", "lag_minutes"], "left")
        .withColumn("correlation", correlation)
        .select("leader", "follower", "lag_minutes", "correlation", "joint_minutes")
    )


def _compute_lagged_moments(counts: DataFrame, max_lag: int, n: int) -> DataFrame:
    """Compute the sum and scaled variance of the ``n`` sampled counts per service and lag."""
    errors, total = F.col("errors"), F.sum("errors")
    scaled_var = (
        n * F.sum(errors.cast(EXACT_DECIMAL_TYPE) * errors)
        - total.cast(EXACT_DECIMAL_TYPE) * total
    )
    return (
        counts.withColumn(
            "lag_minutes", F.explode(F.sequence(F.lit(0), F.lit(max_lag)))
        )
        .withColumn("minute", F.col("minute") - F.col("lag_minutes"))
        .join(counts.select("minute").distinct(), "minute", "left_semi")
        .groupBy("service_name", "lag_minutes")
        .agg(total.alias("total"), scaled_var.cast("double").alias("spread"))
    )


def _compute_lagged_products(counts: DataFrame, max_lag: int, tiles: int) -> DataFrame:
    """Compute the dot product of per-minute error counts for each leader, follower and lag."""
    # Replicate each day's first minutes into the previous day's block to cover the follower's lag.
    earliest = F.col("minute") - max_lag
    day_starts = F.sequence(
        earliest - F.pmod(earliest, _BLOCK_MINUTES), "minute", F.lit(_BLOCK_MINUTES)
    )
    # A sentinel block lists every service, so pairs that never co-occur still get zero-valued rows.
    sentinel_values = {
        "base": F.lit(_SERVICE_LIST_BLOCK),
        "minute": F.lit(0),
        "errors": F.lit(0),
    }
    all_services = counts.select("service_name").distinct().withColumns(sentinel_values)
    stacked_roles = F.stack(
        F.lit(2), F.lit(True), "tile", "other", F.lit(False), "other", "tile"
    )
    return (
        union_all([counts.withColumn("base", F.explode(day_starts)), all_services])
        .withColumn("tile", F.pmod(F.hash("service_name"), tiles))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
        .select("*", stacked_roles.alias("leads", "leader_tile", "follower_tile"))
        .groupBy("leader_tile", "follower_tile", "base")
        .applyInPandas(
            lambda block: _compute_block_products(block, max_lag),
            "leader STRING, follower STRING, lag_minutes INT, product DOUBLE, joint BIGINT",
        )
        .where(F.col("leader") != F.col("follower"))
        .groupBy("leader", "follower", "lag_minutes")
        .agg(F.sum("product").alias("product"), F.sum("joint").alias("joint_minutes"))
    )


def _compute_block_products(block: pd.DataFrame, max_lag: int) -> pd.DataFrame:
    leaders, x = _build_count_matrix(block[block["leads"]], _BLOCK_MINUTES + max_lag)
    followers, y = _build_count_matrix(block[~block["leads"]], _BLOCK_MINUTES + max_lag)
    lags = range(max_lag + 1)
    x = x[:, :_BLOCK_MINUTES]
    y_shifted = np.stack([y[:, lag : lag + _BLOCK_MINUTES].T for lag in lags])
    index = pd.MultiIndex.from_product(
        [lags, leaders, followers], names=["lag_minutes", "leader", "follower"]
    )
    product = x @ y_shifted
    joint = (np.sign(x) @ np.sign(y_shifted)).astype(np.int64)
    sums = pd.DataFrame(
        {"product": product.ravel(), "joint": joint.ravel()}, index
    ).reset_index()
    return (
        sums
        if block["base"].iloc[0] == _SERVICE_LIST_BLOCK
        else sums[sums["joint"] > 0]
    )


def _build_count_matrix(
    counts: pd.DataFrame, num_minutes: int
) -> tuple[pd.Index, np.ndarray]:
    """Return the service names and a service-by-minute matrix of their error counts."""
    codes, services = pd.factorize(counts["service_name"])
    matrix = np.zeros((len(services), num_minutes))
    matrix[codes, (counts["minute"] - counts["base"]).to_numpy()] = counts["errors"]
    return services, matrix


def service_error_correlation(spark: SparkSession, data: EventStore) -> DataFrame:
    """Report the error correlation between each pair of services at lags of up to five minutes.

    A high correlation at a positive lag suggests that the follower depends on the leader.
    """
    return compute_lagged_correlations(read_events(spark, data, ERRORS))
