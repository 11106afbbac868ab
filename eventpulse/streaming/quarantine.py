"""Order topic validation: routes valid orders to a clean table and invalid ones to quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.money import is_finite
from eventpulse.operators.joins import union_all
from eventpulse.plans.orderdb.changes import ORDER_STATUSES
from eventpulse.sources.tables import ORDERS_PROCESSED, POSITION_COLUMNS, Table, by_day
from eventpulse.sources.topics import ORDERS, POSITION_KEYS
from eventpulse.sources.warehouse import Warehouse
from eventpulse.streaming.runner import StreamRunner, run_available_now

CLEAN_ORDERS = Table(
    "orders_clean", {**POSITION_COLUMNS, **ORDERS_PROCESSED.columns}, by_day("order_ts")
)
QUARANTINED_ORDERS = Table(
    "orders_quarantine",
    {
        **POSITION_COLUMNS,
        "broker_ts": "TIMESTAMP",
        "order_id": "STRING",
        "verdict": "STRING",
        "raw_value": "STRING",
    },
    by_day("broker_ts"),
)


def with_verdict(orders: DataFrame) -> DataFrame:
    """Add ``verdict`` to decoded orders: the first validation rule that fails, or ``ok``."""
    has_order_id, has_user_id, has_product_id = (
        F.col(name) != "" for name in ("order_id", "user_id", "product_id")
    )
    rules = {
        "unreadable": F.greatest(*map(F.isnotnull, ORDERS.message_fields)),
        "missing_id": has_order_id & has_user_id & has_product_id,
        "bad_time": F.isnotnull("order_ts"),
        "bad_quantity": F.col("quantity") >= 1,
        "bad_price": (F.col("price") > 0) & is_finite("price"),
        "bad_status": F.col("status").isin(*ORDER_STATUSES),
    }
    # A rule that evaluates to null because of a missing value counts as a failure.
    failures = [
        F.when(condition, None).otherwise(verdict)
        for verdict, condition in rules.items()
    ]
    return orders.withColumn("verdict", F.coalesce(*failures, F.lit("ok")))


def start_quarantine(runner: StreamRunner) -> None:
    """Route every order message to exactly one of ``orders_clean`` and ``orders_quarantine``."""
    is_valid = F.col("verdict") == "ok"
    runner.append(
        CLEAN_ORDERS, with_verdict(runner.events(ORDERS, CLEAN_ORDERS)).filter(is_valid)
    )
    invalid_orders = with_verdict(runner.events(ORDERS, QUARANTINED_ORDERS)).filter(
        ~is_valid
    )
    runner.append(
        QUARANTINED_ORDERS, invalid_orders.withColumnRenamed("value", "raw_value")
    )


def orders_quarantine_stream(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate the order topic and return the validation result for each message.

    Invalid messages keep their position and raw payload, so they can be traced, fixed and replayed.
    """
    warehouse = run_available_now(start_quarantine, spark, data, warehouse)
    valid_orders = warehouse.read(CLEAN_ORDERS).select(
        *POSITION_KEYS, "order_id", F.lit("ok").alias("verdict")
    )
    return union_all(
        [valid_orders, warehouse.read(QUARANTINED_ORDERS).drop("broker_ts")]
    )
