"""Segment users by browsing and purchase behaviour."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.clock import utc_date
from eventpulse.functions.columns import sum_or_zero
from eventpulse.functions.text import CART_PAGE
from eventpulse.operators.joins import union_all
from eventpulse.session import materialize
from eventpulse.sources.recorded import EventStore, read_events
from eventpulse.sources.topics import CLICKS, ORDERS

BEHAVIOUR_FEATURES = ("click_count", "order_rows", "cart_views", "active_days")


@dataclass(frozen=True)
class Segmentation:
    """Cluster centres over user features that are log-transformed and divided by ``scales``.

    Centres are ordered from least to most active.
    """

    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, user_features: DataFrame, segments: int) -> Segmentation:
        """Fit k-means, collapsing duplicate feature rows into weighted points to shrink the input."""
        stddev_exprs = (F.stddev_pop(F.log1p(name)) for name in BEHAVIOUR_FEATURES)
        num_distinct, *stddevs = user_features.agg(
            F.count_distinct(*BEHAVIOUR_FEATURES), *stddev_exprs
        ).first()
        scales = [stddev or 1.0 for stddev in stddevs]
        segments = min(segments, num_distinct)
        if segments < 2:
            return cls(scales, [[0.0] * len(BEHAVIOUR_FEATURES)])
        features = array_to_vector(F.array(*_scaled_features(scales)))
        points = (
            user_features.groupBy(*BEHAVIOUR_FEATURES)
            .count()
            .withColumn("features", features)
        )
        model = KMeans(k=segments, weightCol="count", maxIter=50, tol=0.01, seed=1).fit(
            points
        )
        return cls(
            scales,
            sorted((centre.tolist() for centre in model.clusterCenters()), key=sum),
        )

    def segment(self) -> Column:
        """Return the index of each user's nearest cluster centre."""
        point = _scaled_features(self.scales)
        distances = F.array(
            *(
                sum((x - c) ** 2 for x, c in zip(point, centre))
                for centre in self.centres
            )
        )
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _scaled_features(scales: list[float]) -> list[Column]:
    # Distances are translation-invariant, so mean centring is unnecessary.
    return [F.log1p(name) / scale for name, scale in zip(BEHAVIOUR_FEATURES, scales)]


def user_habits(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Count clicks, orders, cart views and days with a click for each user in either table."""
    daily_clicks = clicks.groupBy("user_id", utc_date("click_ts").alias("day")).agg(
        F.count("*").alias("clicks"),
        F.count_if(F.col("url").startswith(CART_PAGE)).alias("carts"),
    )
    return (
        union_all(
            [daily_clicks, orders.select("user_id", F.lit(True).alias("is_order"))]
        )
        .filter(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            sum_or_zero("clicks").alias("click_count"),
            F.count("is_order").alias("order_rows"),
            sum_or_zero("carts").alias("cart_views"),
            F.count("day").alias("active_days"),
        )
    )


def visitor_segments(
    spark: SparkSession, data: EventStore, segments: int = 5
) -> DataFrame:
    """Return each user's features and segment (0 is least active), for breaking down metrics."""
    clicks, orders = (read_events(spark, data, topic) for topic in (CLICKS, ORDERS))
    user_features = materialize(user_habits(clicks, orders))
    return user_features.withColumn(
        "segment", Segmentation.fit(user_features, segments).segment()
    )
