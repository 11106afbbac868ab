"""Message brokers: a Kafka cluster, or a folder of Parquet records that emulates one."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.columns import all_not_null
from eventpulse.session import PARQUET_WRITE_CONF, materialize, path_exists, scoped_conf
from eventpulse.sources.recorded import read_records, table_path
from eventpulse.sources.tables import CHANGES, RECORD_TABLES, Table
from eventpulse.sources.topics import Topic

EARLIEST = "earliest"
LATEST = "latest"
KAFKA_FORMAT = "kafka"
UNREADABLE_CHANGES = "unreadable_changes"

# By default Spark ignores files over a week older than the newest, which can skip restored files.
_UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "100000d"}
# monotonically_increasing_id() stores the row number within each partition in the low 33 bits.
_ROW_NUMBER_MASK = 2**33 - 1


class Broker(Protocol):
    """Message transport interface for streaming jobs. Records use the ``RECORD_COLUMNS`` schema."""

    def subscribe(self, topic: Topic, checkpoint: str) -> DataFrame:
        """Stream the records of ``topic`` for the query checkpointed at ``checkpoint``."""

    def subscribe_changes(self) -> DataFrame:
        """Stream the order database's CDC feed from the beginning."""

    def publish(self, topic: Topic, messages: DataFrame) -> None:
        """Append the ``value`` of every row to ``topic``."""


@dataclass(frozen=True)
class KafkaBroker:
    """Kafka-backed broker. Requires Spark's Kafka connector on the classpath.

    ``start`` applies only to a query's first run; restarts resume from the checkpoint.
    ``options`` are passed to the connector, e.g. ``maxOffsetsPerTrigger`` or security settings.
    """

    spark: SparkSession
    servers: str
    start: str = LATEST
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self, topic_name: str, start: str) -> dict[str, str]:
        """Return the Kafka source options. By default, missing offsets don't fail the query."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": topic_name,
            "startingOffsets": start,
            "failOnDataLoss": "false",
            # Split skewed topic partitions across multiple tasks.
            "maxRecordsPerPartition": "500000",
            **self.options,
        }

    def subscribe(self, topic: Topic, checkpoint: str) -> DataFrame:
        return self._stream(topic.name, self.start)

    def subscribe_changes(self) -> DataFrame:
        return changes_from_records(self._stream(CHANGES.name, EARLIEST))

    def publish(self, topic: Topic, messages: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": topic.name,
            **self.options,
        }
        messages.select("value").write.format(KAFKA_FORMAT).options(**options).mode(
            "append"
        ).save()

    def _stream(self, topic_name: str, start: str) -> DataFrame:
        reader = self.spark.readStream.format(KAFKA_FORMAT)
        return records_from_kafka(
            reader.options(**self.read_options(topic_name, start)).load()
        )


def records_from_kafka(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the ``RECORD_COLUMNS`` schema."""
    return df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value").cast("string").alias("value"),
    )


def changes_from_records(records: DataFrame) -> DataFrame:
    """Parse JSON-encoded CDC records.

    Records missing ``change_seq``, ``order_id`` or ``op`` are dropped and counted in query metrics.
    """
    change = F.from_json("value", CHANGES.schema, {"timeZone": "UTC"})
    is_valid = all_not_null("change_seq", "order_id", "op")
    return (
        records.select(F.inline(F.array(change)))
        .observe(UNREADABLE_CHANGES, F.count_if(~is_valid).alias("records"))
        .filter(is_valid)
    )


@dataclass(frozen=True)
class FolderBroker:
    """Broker that stores topics as Parquet in a data folder, for replays, archives and tests.

    ``options`` are passed to Spark's file source, e.g. ``maxFilesPerTrigger``.
    """

    spark: SparkSession
    folder: str
    start: str = EARLIEST
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self, topic: Topic, checkpoint: str) -> DataFrame:
        path = table_path(self.folder, RECORD_TABLES[topic])
        records = self._stream(RECORD_TABLES[topic])
        # Write the manifest of backlog files once, so every restart skips the same records.
        manifest_path = f"{checkpoint}/backlog/{topic.name}"
        if not path_exists(self.spark, f"{manifest_path}/_SUCCESS"):
            has_started = path_exists(self.spark, f"{checkpoint}/metadata")
            if (
                self.start == EARLIEST
                or has_started
                or not path_exists(self.spark, path)
            ):
                return records
            files = self.spark.read.format("binaryFile").load(path)
            files.select("_metadata.file_path").write.mode("append").parquet(
                manifest_path
            )
        backlog = self.spark.read.schema("file_path STRING").parquet(manifest_path)
        records_with_path = records.select("*", "_metadata.file_path")
        return records_with_path.join(backlog, "file_path", "left_anti").select(
            *records.columns
        )

    def subscribe_changes(self) -> DataFrame:
        return self._stream(CHANGES)

    def publish(self, topic: Topic, messages: DataFrame) -> None:
        """Append each Spark partition to one topic partition, continuing from its end offset."""
        numbered = messages.select(
            "value",
            F.spark_partition_id().cast("bigint").alias("msg_partition"),
            F.monotonically_increasing_id()
            .bitwiseAND(_ROW_NUMBER_MASK)
            .alias("row_no"),
        )
        path = table_path(self.folder, RECORD_TABLES[topic])
        offset = F.col("row_no")
        if path_exists(self.spark, path):
            # Materialize the offsets so Spark knows their size and can broadcast them if small.
            numbered = numbered.join(
                materialize(self._end_offsets(topic)), "msg_partition", "left"
            )
            offset += F.coalesce("end_offset", F.lit(0))
        records = numbered.select(
            offset.alias("msg_offset"),
            "msg_partition",
            F.date_trunc("MILLISECOND", F.current_timestamp()).alias("broker_ts"),
            "value",
        )
        with scoped_conf(self.spark, PARQUET_WRITE_CONF):
            records.write.mode("append").parquet(path)

    def _end_offsets(self, topic: Topic) -> DataFrame:
        """Return the next offset to assign in each topic partition."""
        records = read_records(self.spark, self.folder, topic)
        return records.groupBy("msg_partition").agg(
            (F.max("msg_offset") + 1).alias("end_offset")
        )

    def _stream(self, table: Table) -> DataFrame:
        # Spark streams a plain path only if it is an existing directory. A glob with a single
        # alternative also matches a single file, or a directory created later.
        parent, _, name = table_path(self.folder, table).rpartition("/")
        escaped_parent = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", parent)
        options = {**_UNLIMITED_FILE_AGE_OPTIONS, **self.options}
        reader = self.spark.readStream.schema(table.schema).options(**options)
        return reader.parquet(f"{escaped_parent}/{{{name}}}")
