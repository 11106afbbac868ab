"""Multivariate anomaly detection on order, click and error counts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.clock import MINUTE, floor_time, timestamp_literal
from eventpulse.models.store import save_model
from eventpulse.operators.joins import union_all
from eventpulse.sample_week import TRAINING_END
from eventpulse.session import materialize
from eventpulse.sources.recorded import EventStore, read_events
from eventpulse.sources.topics import TOPICS
from eventpulse.sources.warehouse import Warehouse

MODEL_NAME = "shop_anomaly_model"
BUCKET_DURATION = 5 * MINUTE
# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_DISTANCE_THRESHOLD = 16.27

_COUNT_COLUMNS = tuple(f"{topic.event}_rows" for topic in TOPICS)
# Added to each variance to keep the covariance matrix invertible when a count is constant.
_RIDGE = 0.001


@dataclass(frozen=True)
class ShopAnomalyModel:
    """The mean and covariance of the three log-transformed event counts per bucket."""

    mean: list[float]
    covariance: list[list[float]]

    @classmethod
    def fit(cls, buckets: DataFrame) -> ShopAnomalyModel | None:
        """Fit the model in a single aggregation, or return ``None`` if ``buckets`` is empty."""
        log_counts = [F.log1p(count_col) for count_col in _COUNT_COLUMNS]
        covariances = (F.covar_pop(x, y) for x in log_counts for y in log_counts)
        mean, flat_cov = buckets.agg(
            F.array(*map(F.avg, log_counts)), F.array(*covariances)
        ).first()
        if None in mean:
            return None
        return cls(
            mean,
            (
                np.reshape(flat_cov, (len(mean), -1)) + _RIDGE * np.eye(len(mean))
            ).tolist(),
        )

    def distance(self) -> Column:
        """Return each bucket's squared Mahalanobis distance from the mean."""
        deviations = [
            F.log1p(count_col) - mean
            for count_col, mean in zip(_COUNT_COLUMNS, self.mean)
        ]
        return sum(
            float(weight) * deviations[row] * deviations[column]
            for (row, column), weight in np.ndenumerate(np.linalg.inv(self.covariance))
        )


def activity_buckets(
    orders: DataFrame, clicks: DataFrame, errors: DataFrame
) -> DataFrame:
    """Count each stream's rows per five-minute bucket, omitting buckets with no events at all."""
    all_events = union_all(
        events.select(
            F.col(topic.time_column).alias("event_ts"), F.lit(1).alias(count_col)
        )
        for topic, count_col, events in zip(
            TOPICS, _COUNT_COLUMNS, (orders, clicks, errors)
        )
    )
    return (
        all_events.filter(F.isnotnull("event_ts"))
        .groupBy(floor_time("event_ts", BUCKET_DURATION).alias("bucket_start"))
        .agg(*(F.count(count_col).alias(count_col) for count_col in _COUNT_COLUMNS))
    )


def score_buckets(buckets: DataFrame, model: ShopAnomalyModel | None) -> DataFrame:
    """Add ``distance`` and ``is_anomaly``, both null if ``model`` is ``None``."""
    distance = model.distance() if model else F.lit(None).cast("double")
    scored = buckets.withColumn("distance", distance)
    return scored.withColumn(
        "is_anomaly", F.col("distance") > ANOMALY_DISTANCE_THRESHOLD
    )


def shop_anomaly_model(
    spark: SparkSession,
    data: EventStore,
    warehouse: Warehouse | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Fit the anomaly model on buckets before ``training_end``, save it, and score later buckets.

    Detects anomalies that per-metric thresholds miss, such as normal traffic with very few orders.
    """
    buckets = materialize(
        activity_buckets(*(read_events(spark, data, topic) for topic in TOPICS))
    )
    is_training = F.col("bucket_start") < timestamp_literal(training_end)
    model = ShopAnomalyModel.fit(buckets.filter(is_training))
    if model:
        save_model(warehouse or Warehouse.scratch(spark), MODEL_NAME, model)
    return score_buckets(buckets.filter(~is_training), model)
