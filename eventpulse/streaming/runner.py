"""Start and monitor streaming queries that read from a broker and write to a warehouse."""

from __future__ import annotations

import enum
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventpulse.session import PARQUET_WRITE_CONF, path_exists, scoped_conf
from eventpulse.sources.brokers import Broker, FolderBroker
from eventpulse.sources.tables import Table
from eventpulse.sources.topics import Topic, decode
from eventpulse.sources.warehouse import Warehouse
from eventpulse.streaming.progress import ProgressLog, observe_record_count

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.1
_REPORT_SECONDS = 15

# Retain more progress updates than any stream can produce between two reports.
_PROGRESS_CONF = {"spark.sql.streaming.numRecentProgressUpdates": "1000"}
_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StateSize(enum.Enum):
    """The amount of state a stream keeps between batches."""

    #: No state, or a few rows per open window. Stored on the heap, in few partitions.
    SMALL = enum.auto()
    #: State per user, product or event. Stored in RocksDB, partitioned across the cluster.
    LARGE = enum.auto()


class StreamFailed(RuntimeError):
    """Raised when a stream fails; the runner's other streams have been stopped."""


@dataclass
class StreamRunner:
    """Runs streaming queries that each write to one table and use a checkpoint named after it.

    With a trigger ``interval`` such as ``"10 seconds"``, they run until one of them terminates.
    Without one, they process the available data, write the windows that it closes, and stop.
    ``state_partitions`` is fixed when a query first starts; it defaults to the session's shuffle
    partitions if set, and otherwise to the number of cores. If a ``progress`` log is given, every
    batch is recorded in it.
    """

    broker: Broker
    warehouse: Warehouse
    interval: str | None = None
    state_partitions: int | None = None
    progress: ProgressLog | None = None
    _queries: dict[str, StreamingQuery] = field(
        default_factory=dict, init=False, repr=False
    )

    def records(self, topic: Topic, table: Table) -> DataFrame:
        """Return the raw records of ``topic`` for the stream that writes to ``table``."""
        records = self.broker.subscribe(topic, self.warehouse.checkpoint_of(table))
        return observe_record_count(records, topic) if self.progress else records

    def events(
        self, topic: Topic, table: Table, only: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the decoded records of ``topic``, with all fields or just those in ``only``."""
        return decode(self.records(topic, table), topic, only)

    def append(
        self, table: Table, df: DataFrame, state: StateSize = StateSize.SMALL
    ) -> None:
        """Start appending the stream ``df`` to ``table`` with exactly-once semantics."""
        name = self.warehouse.create(table)
        writer = self._writer(table, table.rows_to_write(df)).format(
            self.warehouse.provider
        )
        with scoped_conf(self.warehouse.spark, self._conf(state)):
            self._queries[table.name] = writer.partitionBy(
                table.partitioning.column
            ).toTable(name)

    def each_batch(
        self,
        table: Table,
        df: DataFrame,
        write_fn: Callable[[Warehouse, DataFrame, int], None],
    ) -> None:
        """Start a query that calls ``write_fn`` with each micro-batch of ``df`` and its number.

        The last batch is replayed after a failure, so ``write_fn`` must be idempotent.
        """
        self.warehouse.create(table)

        def write_batch(batch_df: DataFrame, batch_no: int) -> None:
            write_fn(self.warehouse.on(batch_df.sparkSession), batch_df, batch_no)

        with scoped_conf(self.warehouse.spark, self._conf(StateSize.LARGE)):
            self._queries[table.name] = (
                self._writer(table, df).foreachBatch(write_batch).start()
            )

    def catch_up(self) -> None:
        """Wait for ``availableNow`` queries. Call before starting one that reads their output."""
        if self.interval is None:
            self._wait()

    def run(self, *jobs: StreamJob) -> None:
        """Run ``jobs`` concurrently and await termination, always stopping all queries on exit."""
        try:
            for start_job in jobs:
                start_job(self)
            self._wait()
        finally:
            queries, self._queries = self._queries, {}
            for query in queries.values():
                query.stop()
            self._report(queries)

    def _wait(self) -> None:
        active_queries = list(self._queries.values())
        reported_at = time.monotonic()
        while active_queries:
            if time.monotonic() - reported_at >= _REPORT_SECONDS:
                self._report(self._queries)
                reported_at = time.monotonic()
            query = active_queries.pop(0)
            try:
                has_terminated = query.awaitTermination(_POLL_SECONDS)
            except StreamingQueryException as error:
                raise StreamFailed(f"Stream {query.name} failed.") from error
            if not has_terminated:
                active_queries.append(query)
            elif self.interval is not None:
                log.warning("Stream %s was stopped; stopping the others.", query.name)
                return

    def _report(self, queries: dict[str, StreamingQuery]) -> None:
        if self.progress:
            self.progress.flush(queries)
        if not log.isEnabledFor(logging.INFO):
            return
        for progress in filter(
            None, (query.lastProgress for query in queries.values())
        ):
            log.info(
                "%s: batch %d took %d messages in %d ms; watermark %s",
                progress.name,
                progress.batchId,
                progress.numInputRows,
                progress.batchDuration,
                progress.eventTime.get("watermark", "none"),
            )

    def _writer(self, table: Table, df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.queryName(self.warehouse.name_of(table))
            .outputMode("append")
            .option("checkpointLocation", self.warehouse.checkpoint_of(table))
            .trigger(**trigger)
        )

    def _conf(self, state: StateSize) -> dict[str, str]:
        """Build the Spark config for one query, which copies the session config when it starts."""
        spark = self.warehouse.spark
        defaults = {
            **_PROGRESS_CONF,
            **(_ROCKSDB_CONF if state is StateSize.LARGE else {}),
        }
        num_partitions = int(
            self.state_partitions
            or spark.conf.get("spark.sql.shuffle.partitions", None)
            or spark.sparkContext.defaultParallelism
        )
        if state is StateSize.SMALL:
            num_partitions = max(2, num_partitions // 16)
        return {
            **{
                key: value
                for key, value in defaults.items()
                if spark.conf.get(key, None) is None
            },
            **PARQUET_WRITE_CONF,
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.streaming.multipleWatermarkPolicy": "min",
        }


StreamJob = Callable[[StreamRunner], None]


def run_available_now(
    job: StreamJob, spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> Warehouse:
    """Run ``job`` over the data folder's current contents and return the output warehouse.

    Given the warehouse of an earlier run, the job resumes from its checkpoints.
    """
    if isinstance(data, Warehouse):
        raise ValueError(
            "This job reads topics, so it needs a data folder and not a warehouse."
        )
    if not path_exists(spark, str(data)):
        raise FileNotFoundError(f"There is no data folder {data}.")
    warehouse = warehouse or Warehouse.scratch(spark)
    StreamRunner(FolderBroker(spark, data), warehouse).run(job)
    return warehouse
