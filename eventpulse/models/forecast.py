"""Day-ahead forecast of hourly orders per product.

Most products have too few orders to estimate their own daily seasonality, so the forecast is
top-down: the shop's typical hourly volume is allocated by each product's share of recent sales.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpulse.functions.clock import (
    HOUR,
    to_micros,
    time_bucket_index,
    time_bucket_start,
)
from eventpulse.functions.columns import all_not_null, sum_or_zero
from eventpulse.sample_week import LAST_DAY
from eventpulse.session import materialize
from eventpulse.sources.recorded import EventStore, read_events
from eventpulse.sources.topics import ORDERS

# Half-life of an order's weight, measured back from the latest training order.
HALF_LIFE_DAYS = 7


def forecast_day(orders: DataFrame, day_start: datetime) -> DataFrame:
    """Return ``forecast`` and ``actual`` orders per known product for 24 hours from ``day_start``.

    Uses all earlier orders, weighted by recency. The shop's hourly baseline is a weighted median
    across days, making it robust to one-off sales and to outlier dates caused by clock resets.
    """
    first_hour = to_micros(day_start) // to_micros(HOUR)
    hour, weight = F.col("hour"), F.col("weight")
    hourly_orders = materialize(
        orders.filter(all_not_null("product_id", "order_ts"))
        .groupBy(
            "product_id",
            (time_bucket_index("order_ts", HOUR) - first_hour).alias("hour"),
        )
        .agg(F.count("*").alias("orders"))
        .filter(hour < 24)
    )
    latest_hour = hourly_orders.filter(hour < 0).agg(F.max(hour)).first()[0] or 0
    recency = F.when(
        hour < 0, F.pow(2, (hour - latest_hour) / (24 * HALF_LIFE_DAYS))
    ).otherwise(0)
    hourly_orders = hourly_orders.withColumns(
        {"recency": recency, "weight": recency * F.col("orders")}
    )
    # Aggregate all training hours into hour -1 to limit each product's map to 25 entries.
    products = (
        hourly_orders.groupBy("product_id", F.greatest(hour, F.lit(-1)).alias("hour"))
        .agg(F.sum("orders").alias("orders"), F.sum(weight).alias("weight"))
        .groupBy("product_id")
        .agg(
            F.sum(weight).alias("weight"),
            (F.min(hour) < 0).alias("is_known"),
            F.map_from_entries(F.collect_list(F.struct(hour, "orders"))).alias(
                "actuals"
            ),
        )
        .filter("is_known")
    )
    return (
        products.withColumn(
            "rates", _orders_per_weight(hourly_orders.filter(weight > 0)).scalar()
        )
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .select(
            "product_id",
            time_bucket_start(first_hour + hour, HOUR).alias("hour_start"),
            F.coalesce(F.col("actuals")[hour], F.lit(0)).alias("actual"),
            F.coalesce(weight * F.col("rates")[hour], F.lit(0)).alias("forecast"),
        )
    )


def _orders_per_weight(history: DataFrame) -> DataFrame:
    """Return one row mapping hour of day to the shop's weighted median orders per unit weight."""
    hour_of_day = F.pmod("hour", 24)
    orders = F.col("orders")
    counts = F.array(
        *(sum_or_zero(F.when(hour_of_day == hour, orders)) for hour in range(24))
    )
    hour_window = Window.partitionBy("hour")
    is_upper_half = 2 * F.sum("recency").over(hour_window.orderBy(orders)) >= F.sum(
        "recency"
    ).over(hour_window)
    return (
        history.groupBy(F.floor(F.col("hour") / 24))
        .agg(
            counts.alias("counts"),
            F.sum("weight").alias("weight"),
            F.max("recency").alias("recency"),
        )
        .select("weight", "recency", F.posexplode("counts").alias("hour", "orders"))
        .withColumn("upper_half", F.when(is_upper_half, orders))
        .groupBy("hour")
        .agg((F.min("upper_half") / F.sum("weight")).alias("rate"))
        .select(F.map_from_entries(F.collect_list(F.struct("hour", "rate"))))
    )


def order_volume_forecast(
    spark: SparkSession, data: EventStore, day_start: datetime = LAST_DAY
) -> DataFrame:
    """Return each product's forecast and actual orders for the 24 hours from ``day_start``.

    Sum the forecast over products to get a baseline to plot against the order trend.
    """
    return forecast_day(read_events(spark, data, ORDERS), day_start)
