"""Revenue by status, product and order value, and a day-over-day revenue bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpulse.functions.clock import HOUR, floor_time, utc_date
from eventpulse.functions.columns import all_not_null, sum_or_zero
from eventpulse.functions.money import is_finite, order_cents
from eventpulse.functions.text import normalize_upper
from eventpulse.operators.joins import join_lookup, union_all
from eventpulse.operators.ordered import magnitude_block, with_running_totals
from eventpulse.operators.quantiles import approximate_quantiles
from eventpulse.plans.orderdb.changes import CANCELLED
from eventpulse.sources.recorded import EventStore, read_events
from eventpulse.sources.topics import ORDERS


def build_status_rollup(orders: DataFrame) -> DataFrame:
    """Roll up orders, buyers and revenue by day and normalized status, by day, and overall.

    ``level`` distinguishes total rows from groups whose date is null due to a missing timestamp.
    """
    level = F.when(F.grouping_id() == 0, "status").when(F.grouping_id() == 1, "day")
    return (
        orders.withColumn("order_date", utc_date("order_ts"))
        .withColumn("status", normalize_upper("status", "UNKNOWN"))
        .withColumn(
            "net_total", F.when(F.col("status") != CANCELLED, F.col("order_total"))
        )
        .rollup("order_date", "status")
        .agg(
            level.otherwise("all").alias("level"),
            F.count("order_id").alias("orders_count"),
            F.count_distinct("user_id").alias("buyers"),
            sum_or_zero("order_total").alias("revenue"),
            sum_or_zero("net_total").alias("net_revenue"),
        )
        .select(
            "level",
            "order_date",
            "status",
            "orders_count",
            "buyers",
            "revenue",
            "net_revenue",
        )
    )


def aggregate_daily_product_sales(orders: DataFrame) -> DataFrame:
    """Aggregate order row counts, units and revenue in cents per product and order date."""
    return (
        orders.filter(all_not_null("product_id", "order_ts"))
        .groupBy(utc_date("order_ts").alias("order_date"), "product_id")
        .agg(
            F.count("*").alias("order_rows"),
            sum_or_zero("quantity").alias("units"),
            F.sum(order_cents()).alias("revenue_cents"),
        )
    )


def rank_products(orders: DataFrame) -> DataFrame:
    """Return daily product sales with revenue rank, revenue share and previous-day revenue.

    Ranks are derived from a running count over each day's distinct revenue values, which avoids
    sorting all of a day's products in a single task.
    """
    sales = aggregate_daily_product_sales(orders)
    cents = F.col("revenue_cents")
    rank_lookup = with_running_totals(
        sales.groupBy("order_date", cents).agg(F.count("*").alias("tied")),
        ["order_date"],
        "revenue_cents",
        magnitude_block("revenue_cents"),
        running={"not_better": (F.sum, "tied")},
        overall={
            "products": (F.sum, "tied"),
            "day_cents": (F.sum, F.col("tied") * cents),
        },
    )
    product_window = Window.partitionBy("product_id").orderBy(F.unix_date("order_date"))
    sales_with_lag = sales.withColumn(
        "earlier_cents", F.sum(cents).over(product_window.rangeBetween(-1, -1))
    )
    return join_lookup(
        sales_with_lag, rank_lookup, ["revenue_cents", "order_date"]
    ).select(
        *sales.columns,
        (F.col("products") - F.col("not_better") + 1).alias("day_rank"),
        F.try_divide(cents, "day_cents").alias("day_share"),
        F.coalesce("earlier_cents", F.lit(0)).alias("previous_day_cents"),
    )


def decompose_revenue_change(orders: DataFrame) -> DataFrame:
    """Decompose day-over-day revenue change into volume, price and assortment effects.

    Both days must have sales. For a product sold on both, ``from_volume`` is the change in units at
    the previous day's average price, floored to cents, and ``from_price`` is the remainder.
    ``from_range`` is the change from all other products. The three sum exactly to the total change.
    """
    sales = aggregate_daily_product_sales(orders)
    previous_day_sales = sales.select(
        F.date_add("order_date", 1).alias("order_date"),
        "product_id",
        F.col("units").alias("previous_units"),
        F.col("revenue_cents").alias("previous_cents"),
    )
    metric_cols = ("units", "revenue_cents", "previous_units", "previous_cents")
    units, cents, previous_units, previous_cents = map(F.col, metric_cols)
    is_comparable = (units > 0) & (previous_units > 0)
    revenue_delta = F.zeroifnull(cents) - F.zeroifnull(previous_cents)
    volume_effect = F.floor(
        (units - previous_units) * F.try_divide(previous_cents, previous_units)
    )
    return (
        union_all([sales, previous_day_sales])
        .groupBy("order_date", "product_id")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
        .groupBy("order_date")
        .agg(
            F.sum(previous_cents).alias("previous_cents"),
            sum_or_zero(F.when(is_comparable, volume_effect)).alias("from_volume"),
            sum_or_zero(F.when(is_comparable, revenue_delta - volume_effect)).alias(
                "from_price"
            ),
            F.sum(F.when(is_comparable, 0).otherwise(revenue_delta)).alias(
                "from_range"
            ),
            F.sum(cents).alias("revenue_cents"),
        )
        .filter(all_not_null("previous_cents", "revenue_cents"))
    )


def compute_order_value_percentiles(orders: DataFrame) -> DataFrame:
    """Compute the hourly distribution of order totals, excluding non-finite values."""
    return (
        orders.filter(F.isnotnull("order_ts") & is_finite("order_total"))
        .groupBy(floor_time("order_ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("order_rows"),
            F.avg("order_total").alias("mean_total"),
            F.max("order_total").alias("max_total"),
            *approximate_quantiles(
                "order_total", p50_total=0.5, p90_total=0.9, p99_total=0.99
            ),
        )
    )


def revenue_by_status_rollup(spark: SparkSession, data: EventStore) -> DataFrame:
    """Report orders and revenue by day and status with subtotals, showing how much is cancelled."""
    return build_status_rollup(read_events(spark, data, ORDERS))


def product_daily_revenue(spark: SparkSession, data: EventStore) -> DataFrame:
    """Rank all products by daily revenue, with their revenue share and previous-day revenue."""
    return rank_products(read_events(spark, data, ORDERS))


def revenue_bridge(spark: SparkSession, data: EventStore) -> DataFrame:
    """Report day-over-day revenue change broken down by volume, price and product assortment."""
    return decompose_revenue_change(read_events(spark, data, ORDERS))


def order_value_percentiles(spark: SparkSession, data: EventStore) -> DataFrame:
    """Report hourly order value percentiles, which are more robust to mispricing than the mean."""
    return compute_order_value_percentiles(read_events(spark, data, ORDERS))
