"""Per-batch progress logging and reporting for streaming queries."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from eventpulse.functions.columns import sum_or_zero
from eventpulse.sources.brokers import UNREADABLE_CHANGES
from eventpulse.sources.tables import Table, by_day
from eventpulse.sources.topics import TOPICS, Topic
from eventpulse.sources.warehouse import Warehouse

# A row with a null ``batch_no`` marks the start of a stream, so idle streams are reported too.
PROGRESS = Table(
    "stream_progress",
    {
        "run_started_at": "TIMESTAMP",
        "table_name": "STRING",
        "batch_no": "BIGINT",
        "started_at": "TIMESTAMP",
        "messages": "BIGINT",
        "unreadable_changes": "BIGINT",
        "input_rate": "DOUBLE",
        "processing_rate": "DOUBLE",
        "busy_seconds": "DOUBLE",
        "open_groups": "BIGINT",
    },
    by_day("started_at"),
)


def observe_record_count(records: DataFrame, topic: Topic) -> DataFrame:
    """Count records as they are read. Spark's own count excludes those filtered out by the scan."""
    return records.observe(topic.name, F.count("*").alias("records"))


class ProgressLog:
    """Persists batch progress for one run. Flush it often: Spark retains only recent updates."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._started_at = datetime.now(UTC)
        self._last_stored: dict[str, int] = {}

    def flush(self, queries: Mapping[str, StreamingQuery]) -> None:
        """Record the batches completed since the last flush. ``queries`` is keyed by table name."""
        rows, last_batch_ids = [], {}
        for name, query in queries.items():
            previous_batch_id = self._last_stored.get(name)
            query_rows = (
                [{"started_at": self._started_at}] if previous_batch_id is None else []
            )
            last_batch_ids[name] = (
                -1 if previous_batch_id is None else previous_batch_id
            )
            for progress in query.recentProgress:
                if (
                    "addBatch" in progress.durationMs
                    and progress.batchId > last_batch_ids[name]
                ):
                    query_rows.append(_progress_to_row(progress))
                    last_batch_ids[name] = progress.batchId
            rows += [
                {"run_started_at": self._started_at, "table_name": name, **row}
                for row in query_rows
            ]
        if rows:
            arrow_table = pa.Table.from_pylist(
                rows, to_arrow_schema(StructType.fromDDL(PROGRESS.schema))
            )
            self._warehouse.append(
                PROGRESS, self._warehouse.spark.createDataFrame(arrow_table)
            )
        self._last_stored |= last_batch_ids


def _progress_to_row(progress: StreamingQueryProgress) -> dict:
    observed = progress.observedMetrics
    counts = [
        observed[topic.name]["records"] for topic in TOPICS if topic.name in observed
    ]
    state_rows = sum(operator.numRowsTotal for operator in progress.stateOperators)
    return {
        "batch_no": progress.batchId,
        "started_at": datetime.fromisoformat(progress.timestamp),
        "messages": sum(counts) if counts else progress.numInputRows,
        "unreadable_changes": observed.get(UNREADABLE_CHANGES, {"records": 0})[
            "records"
        ],
        "input_rate": progress.inputRowsPerSecond,
        "processing_rate": progress.processedRowsPerSecond,
        "busy_seconds": progress.batchDuration / 1000,
        # State stores that don't track their row count report a negative number.
        "open_groups": state_rows if state_rows >= 0 else None,
    }


def summarize_progress_by_run(warehouse: Warehouse) -> DataFrame:
    """Return the input count, processing statistics and final state size per run and stream."""
    run_window = Window.orderBy("run_started_at")
    last_open_groups = F.last("open_groups", ignorenulls=True).over(
        run_window.partitionBy("table_name")
    )
    return (
        warehouse.read(PROGRESS)
        .groupBy("run_started_at", "table_name")
        .agg(
            sum_or_zero("messages").alias("messages_read"),
            F.max_by("open_groups", "batch_no").alias("open_groups"),
            F.count("batch_no").alias("batches"),
            sum_or_zero("busy_seconds").alias("busy_seconds"),
        )
        .select(
            F.dense_rank().over(run_window).alias("run_no"),
            "table_name",
            "messages_read",
            F.zeroifnull(last_open_groups).alias("open_groups"),
            "batches",
            "busy_seconds",
            F.try_divide("messages_read", "busy_seconds").alias("processing_rate"),
        )
    )
