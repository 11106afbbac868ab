"""Table definitions for the monitoring application's seven tables and the raw inputs."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpulse.functions.clock import utc_date
from eventpulse.functions.columns import isin_null_safe
from eventpulse.sources.topics import CLICKS, ERRORS, ORDERS, TOPICS, to_ddl_schema


@dataclass(frozen=True)
class Partitioning:
    """A partition column derived from a table's other columns at write time."""

    column: str
    data_type: str
    value: Callable[[], Column]
    #: The source timestamp column, for daily partitioning.
    time: str | None = None

    def is_in(self, values: Collection) -> Column:
        """Return a partition filter matching ``values``, which may include null."""
        return isin_null_safe(self.column, values)


def by_day(time_col: str) -> Partitioning:
    """Partition by the UTC date of ``time_col``; null timestamps go to the null partition."""
    return Partitioning("event_date", "DATE", partial(utc_date, time_col), time_col)


def by_hash(key: str, buckets: int = 64) -> Partitioning:
    """Partition by hash bucket of ``key``, for tables queried by key rather than by time."""
    return Partitioning("key_bucket", "INT", lambda: F.pmod(F.hash(key), buckets))


def by_id_range(
    id_col: str, suffix_length: int = 6, buckets: int = 4096
) -> Partitioning:
    """Partition by hash bucket of the ID prefix, ignoring the last ``suffix_length`` characters.

    IDs increase over time and most updates affect recent rows, so a merge rewrites few buckets.
    """

    def compute_bucket() -> Column:
        prefix = F.left(id_col, F.length(id_col) - suffix_length)
        return F.pmod(F.xxhash64(prefix), buckets).cast("int")

    return Partitioning("id_bucket", "INT", compute_bucket)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: unqualified name, schema and partitioning.

    ``key`` lists the primary key columns of a streaming table that supports corrections.
    """

    name: str
    columns: Mapping[str, str]
    partitioning: Partitioning
    key: tuple[str, ...] = ()

    @property
    def corrections(self) -> Table:
        """The corrections table, whose rows override streamed rows with the same ``key``."""
        return Table(f"{self.name}_corrections", self.columns, self.partitioning)

    @property
    def schema(self) -> str:
        """The declared columns as DDL."""
        return to_ddl_schema(self.columns)

    def rows_to_write(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df``, in order, and add the partition column."""
        projected_df = df.select(*self.columns)
        return projected_df.withColumn(
            self.partitioning.column, self.partitioning.value()
        )


WINDOW_COLUMNS = {"window_start": "TIMESTAMP", "window_end": "TIMESTAMP"}
POSITION_COLUMNS = {"msg_partition": "BIGINT", "msg_offset": "BIGINT"}

# The dashboard and other downstream consumers depend on these table and column names.
ORDERS_PROCESSED = Table(
    "orders_processed",
    {
        "order_id": "STRING",
        "user_id": "STRING",
        "product_id": "STRING",
        "quantity": "INT",
        "price": "DOUBLE",
        "order_total": "DOUBLE",
        "status": "STRING",
        "order_ts": "TIMESTAMP",
    },
    by_day("order_ts"),
)
CLICKS_PROCESSED = Table("clicks_processed", CLICKS.event_columns, by_day("click_ts"))
ERRORS_PROCESSED = Table("errors_processed", ERRORS.event_columns, by_day("error_ts"))
ORDER_WINDOWS = Table(
    "orders_revenue_per_minute",
    {**WINDOW_COLUMNS, "orders_count": "BIGINT", "total_revenue": "DOUBLE"},
    by_day("window_start"),
    key=("window_start",),
)
ACTIVE_USER_WINDOWS = Table(
    "active_users_per_window",
    {**WINDOW_COLUMNS, "active_users_approx": "BIGINT"},
    by_day("window_start"),
    key=("window_start",),
)
ERROR_WINDOWS = Table(
    "errors_per_minute",
    {
        **WINDOW_COLUMNS,
        "service_name": "STRING",
        "severity": "STRING",
        "error_count": "BIGINT",
    },
    by_day("window_start"),
    key=("window_start", "service_name", "severity"),
)
ALERTS = Table(
    "alerts",
    {
        "alert_id": "STRING",
        "alert_type": "STRING",
        "description": "STRING",
        "alert_timestamp": "TIMESTAMP",
        "metric_value": "DOUBLE",
    },
    by_day("alert_timestamp"),
)

DETAIL_TABLES = {
    ORDERS: ORDERS_PROCESSED,
    CLICKS: CLICKS_PROCESSED,
    ERRORS: ERRORS_PROCESSED,
}

RECORD_COLUMNS = {
    "msg_offset": "BIGINT",
    "msg_partition": "BIGINT",
    "broker_ts": "TIMESTAMP",
    "value": "STRING",
}
RECORD_TABLES = {
    topic: Table(f"{topic.event}_messages", RECORD_COLUMNS, by_day("broker_ts"))
    for topic in TOPICS
}

_ORDER_STRUCT_TYPE = (
    "STRUCT<user_id: STRING, product_id: STRING, quantity: INT, price: DOUBLE, "
    "status: STRING, order_ts: TIMESTAMP>"
)
CHANGES = Table(
    "order_changes",
    {
        "change_seq": "BIGINT",
        "order_id": "STRING",
        "op": "STRING",
        "changed_at": "TIMESTAMP",
        "row_before": _ORDER_STRUCT_TYPE,
        "row_after": _ORDER_STRUCT_TYPE,
    },
    by_day("changed_at"),
)
INCIDENTS = Table(
    "service_incidents",
    {
        "incident_id": "BIGINT",
        "service_name": "STRING",
        "started_at": "TIMESTAMP",
        "ended_at": "TIMESTAMP",
    },
    by_day("started_at"),
)
REQUESTS = Table(
    "service_requests",
    {
        "instance_id": "BIGINT",
        "minute_start": "TIMESTAMP",
        "service_name": "STRING",
        "requests": "BIGINT",
    },
    by_day("minute_start"),
)
