"""Tables maintained from the order database's change data capture (CDC) feed.

Changes can be late, duplicated or out of order, so an order's state is defined by its change with
the highest ``change_seq``. Deleted orders are retained as tombstones so that an older change cannot
restore them. The result is independent of batch boundaries and batch order.

Each batch only appends states, and readers deduplicate to the latest one (merge-on-read). A
bucket's recent states are periodically compacted into the settled table. No step overwrites the
only copy of a row, so a stream can safely fail at any point, even during a commit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.clock import HOUR, floor_time
from eventpulse.functions.columns import sum_or_zero
from eventpulse.functions.money import order_cents
from eventpulse.operators.joins import union_all
from eventpulse.plans.orderdb.changes import CANCELLED, state_after
from eventpulse.session import cached
from eventpulse.sources.tables import ORDERS_PROCESSED, Table, by_id_range
from eventpulse.sources.topics import ORDERS
from eventpulse.sources.warehouse import Warehouse
from eventpulse.streaming.carry import BatchStateTable
from eventpulse.streaming.runner import StreamRunner, run_available_now

_ORDER_COLUMNS = {
    "order_id": "STRING",
    "change_seq": "BIGINT",
    **ORDERS_PROCESSED.columns,
}
_AMOUNT_COLUMNS = ("net_orders", "net_cents", "cancelled_orders", "cancelled_cents")

# Every FOLD_EVERY batches, compact the buckets that have at least FOLD_EVERY recent files, or
# whose ratio of recent to settled rows has reached COMPACTION_RATIO.
FOLD_EVERY = 100
COMPACTION_RATIO = 0.25


class OrderStateStore:
    """Stores order states in a compacted table ``name`` (one row per order) and a recent table.

    ``load_no`` identifies the load that wrote each state.
    """

    def __init__(self, name: str) -> None:
        columns = {**_ORDER_COLUMNS, "is_live": "BOOLEAN", "load_no": "BIGINT"}
        self.layout = by_id_range("order_id")
        self.settled = Table(name, columns, self.layout)
        self.recent = Table(f"{name}_recent", columns, self.layout)

    def add(self, warehouse: Warehouse, changes: DataFrame, load_no: int) -> None:
        """Append each order's latest state in ``changes``. Safe to retry: readers deduplicate."""
        states = get_latest_states(changes_to_states(changes))
        warehouse.append(self.recent, states.withColumn("load_no", F.lit(load_no)))

    def versions(self, warehouse: Warehouse, where: Column | None = None) -> DataFrame:
        """Return all stored states, including superseded versions."""
        return union_all(
            warehouse.read(table, where) for table in (self.settled, self.recent)
        )

    def fold(self, warehouse: Warehouse) -> None:
        """Compact buckets with many recent rows or files to one settled state per order."""
        bucket_col = self.layout.column
        settled_counts = (
            warehouse.scan(self.settled)
            .groupBy(bucket_col)
            .agg(F.count("*").alias("settled"))
        )
        recent_counts = (
            warehouse.scan(self.recent)
            .select(bucket_col, F.input_file_name().alias("file"))
            .groupBy(bucket_col)
            .agg(F.count("*").alias("recent"), F.count_distinct("file").alias("files"))
        )
        ratio_reached = F.col("recent") >= COMPACTION_RATIO * F.zeroifnull("settled")
        to_compact = recent_counts.join(settled_counts, bucket_col, "left").filter(
            ratio_reached | (F.col("files") >= FOLD_EVERY)
        )
        bucket_ids = [
            bucket_id for (bucket_id,) in to_compact.select(bucket_col).collect()
        ]

        # Copy the settled rows to the recent table first, so a failed overwrite cannot lose them.
        bucket_filter = self.layout.is_in(bucket_ids)
        warehouse.append(self.recent, warehouse.read(self.settled, bucket_filter))
        latest_states = get_latest_states(warehouse.read(self.recent, bucket_filter))
        warehouse.replace_partitions(self.settled, latest_states, sort_by=["order_id"])
        for bucket_id in bucket_ids:
            warehouse.empty_partition(self.recent, bucket_id)


ORDER_STATES = OrderStateStore("order_states")
# The revenue stream keeps its own copy, so that each table has a single writer.
REVENUE_STATES = OrderStateStore("net_revenue_order_states")
NET_REVENUE = BatchStateTable(
    "net_revenue_hours",
    {"hour_start": "TIMESTAMP", **dict.fromkeys(_AMOUNT_COLUMNS, "BIGINT")},
)


def changes_to_states(changes: DataFrame) -> DataFrame:
    """Return the order state after each change; ``is_live`` is false for deletes."""
    states = changes.withColumn("state", state_after()).select(
        "order_id", "change_seq", "state.*", F.isnotnull("state").alias("is_live")
    )
    return ORDERS.with_derived(states)


def get_latest_states(states: DataFrame) -> DataFrame:
    """Deduplicate by ``order_id``, keeping the state with the highest ``change_seq``."""
    state_struct = F.struct(*(name for name in states.columns if name != "order_id"))
    latest_states = states.groupBy("order_id").agg(
        F.max_by(state_struct, "change_seq").alias("newest")
    )
    return latest_states.select("order_id", "newest.*")


def compute_revenue_deltas(states: DataFrame, sign: int) -> DataFrame:
    """Return each live, timestamped order's contribution to its hourly totals, times ``sign``."""
    is_cancelled = F.col("status").eqNullSafe(CANCELLED)
    signed_cents = sign * order_cents()
    return states.filter(F.col("is_live") & F.isnotnull("order_ts")).select(
        floor_time("order_ts", HOUR).alias("hour_start"),
        F.when(~is_cancelled, sign).alias("net_orders"),
        F.when(~is_cancelled, signed_cents).alias("net_cents"),
        F.when(is_cancelled, sign).alias("cancelled_orders"),
        F.when(is_cancelled, signed_cents).alias("cancelled_cents"),
    )


def write_order_states(
    warehouse: Warehouse, changes: DataFrame, batch_no: int = 0
) -> None:
    """Apply one batch of inserts, updates and deletes to ``order_states``."""
    ORDER_STATES.add(warehouse, changes, batch_no)
    if (batch_no + 1) % FOLD_EVERY == 0:
        ORDER_STATES.fold(warehouse)


def write_net_revenue(
    warehouse: Warehouse, changes: DataFrame, batch_no: int = 0
) -> None:
    """Update hourly totals by retracting the changed orders' old states and adding their new ones.

    The totals record the last load applied to them, and all later loads are applied together.
    States written by a failed attempt are therefore applied exactly once.
    """
    last_load_no = NET_REVENUE.last_batch_no(warehouse)
    REVENUE_STATES.add(warehouse, changes, last_load_no + 1)
    is_applied = F.col("load_no") <= last_load_no
    pending_ids = warehouse.read(REVENUE_STATES.recent, ~is_applied).select("order_id")
    bucket_filter = warehouse.partitions_of(REVENUE_STATES.recent, pending_ids)
    versions = REVENUE_STATES.versions(warehouse, bucket_filter).join(
        pending_ids, "order_id", "left_semi"
    )
    with cached(versions) as changed_states:
        # Hours with no remaining orders are kept as zero rows, so the load number is never lost.
        amounts = union_all(
            [
                NET_REVENUE.left_by(warehouse, last_load_no),
                compute_revenue_deltas(
                    get_latest_states(changed_states.filter(is_applied)), sign=-1
                ),
                compute_revenue_deltas(get_latest_states(changed_states), sign=1),
            ]
        )
        sums = (sum_or_zero(name).alias(name) for name in _AMOUNT_COLUMNS)
        NET_REVENUE.leave(
            warehouse, last_load_no + 1, amounts.groupBy("hour_start").agg(*sums)
        )
    if (batch_no + 1) % FOLD_EVERY == 0:
        REVENUE_STATES.fold(warehouse)


def current_orders(warehouse: Warehouse) -> DataFrame:
    """Return the latest state of each order, excluding deleted orders."""
    return (
        get_latest_states(ORDER_STATES.versions(warehouse))
        .filter("is_live")
        .select(*_ORDER_COLUMNS)
    )


def net_revenue(warehouse: Warehouse) -> DataFrame:
    """Return revenue net of cancellations for each hour that still has at least one order."""
    hourly_totals = NET_REVENUE.left_by(warehouse, NET_REVENUE.last_batch_no(warehouse))
    return hourly_totals.filter(F.col("net_orders") + F.col("cancelled_orders") > 0)


def start_order_states(runner: StreamRunner) -> None:
    """Start the stream that applies the change feed to ``order_states``."""
    runner.each_batch(
        ORDER_STATES.settled, runner.broker.subscribe_changes(), write_order_states
    )


def start_net_revenue(runner: StreamRunner) -> None:
    """Start updating ``net_revenue_hours`` from the change feed, including past hours."""
    runner.each_batch(
        NET_REVENUE.table, runner.broker.subscribe_changes(), write_net_revenue
    )


def order_changes_upsert(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the change feed into a table of current orders.

    Returns one row per existing order, so reports don't need to query the source database.
    """
    return current_orders(run_available_now(start_order_states, spark, data, warehouse))


def net_revenue_stream(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the change feed into hourly revenue net of cancellations, updates and deletes.

    The live revenue metric counts an order once and never revises it. Here an order is attributed
    to the hour it was placed, and that hour's totals are updated whenever the order changes.
    """
    return net_revenue(run_available_now(start_net_revenue, spark, data, warehouse))
