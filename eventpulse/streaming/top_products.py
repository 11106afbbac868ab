"""Top-selling products per ten-minute tumbling window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpulse.functions.clock import MINUTE
from eventpulse.functions.columns import all_not_null, sum_or_zero
from eventpulse.operators.windows import SlidingWindowSpec, aggregate_sliding_windows
from eventpulse.plans.metrics import ORDER_METRIC
from eventpulse.session import cached
from eventpulse.sources.tables import Table, by_day
from eventpulse.sources.topics import ORDERS
from eventpulse.sources.warehouse import Warehouse
from eventpulse.streaming.runner import StreamRunner, run_available_now

TOP_PRODUCTS = Table(
    "top_products",
    {
        "window_start": "TIMESTAMP",
        "position": "INT",
        "product_id": "STRING",
        "units": "BIGINT",
        "order_rows": "BIGINT",
    },
    by_day("window_start"),
)


def aggregate_product_sales(orders: DataFrame, period: timedelta) -> DataFrame:
    """Sum units and count order rows per product in tumbling windows of length ``period``."""
    window_spec = SlidingWindowSpec(
        length=period, slide=period, delay=ORDER_METRIC.windows.delay
    )
    sales = window_spec.watermarked(
        orders.filter(all_not_null("product_id", "order_ts")), "order_ts"
    )
    measures = [
        sum_or_zero("quantity").alias("units"),
        F.count("*").alias("order_rows"),
    ]
    return aggregate_sliding_windows(
        sales, "order_ts", window_spec, measures, ["product_id"]
    )


def rank_top_products(sales: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` products by units in each window, breaking ties by lowest ID.

    Spark applies the limit in every task before the shuffle, so the final ranking sees only each
    task's top rows, regardless of the number of products.
    """
    rank_window = Window.partitionBy("window_start").orderBy(
        F.desc("units"), "product_id"
    )
    ranked = sales.withColumn("position", F.row_number().over(rank_window))
    return ranked.filter(F.col("position") <= places)


def start_top_products(
    runner: StreamRunner, period: timedelta = 10 * MINUTE, places: int = 5
) -> None:
    """Append each window's top-selling products to ``top_products`` when the window closes."""

    def write_rankings(
        warehouse: Warehouse, closed_windows: DataFrame, _batch_no: int
    ) -> None:
        # All products in a window are emitted in the same batch, so its ranking is final.
        with cached(rank_top_products(closed_windows, places)) as rankings:
            warehouse.append_missing(
                TOP_PRODUCTS, rankings, ["window_start", "position"]
            )

    orders = runner.events(ORDERS, TOP_PRODUCTS, only=["product_id", "quantity"])
    runner.each_batch(
        TOP_PRODUCTS, aggregate_product_sales(orders, period), write_rankings
    )


def top_products_stream(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the five top-selling products per ten-minute window, to detect demand surges early."""
    return run_available_now(start_top_products, spark, data, warehouse).read(
        TOP_PRODUCTS
    )
