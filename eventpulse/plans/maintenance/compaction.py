"""Compact the small files written by a stream into a few large files per daily partition."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.columns import sum_or_zero
from eventpulse.operators.joins import join_lookup
from eventpulse.operators.skew import repartition_by_keys
from eventpulse.sources.recorded import EventStore, read_events
from eventpulse.sources.tables import CLICKS_PROCESSED, Table
from eventpulse.sources.topics import CLICKS
from eventpulse.sources.warehouse import Warehouse

CLICKS_BY_DAY = Table(
    "clicks_by_day", CLICKS_PROCESSED.columns, CLICKS_PROCESSED.partitioning
)


class CompactionError(RuntimeError):
    """Raised when a compacted partition doesn't match its source rows."""


def compact(
    warehouse: Warehouse,
    table: Table,
    source_df: DataFrame,
    time_column: str,
    target_file_bytes: int,
) -> None:
    """Overwrite the partitions of ``table`` present in ``source_df`` and verify the result.

    Each file holds up to about ``target_file_bytes`` of uncompressed data, which is also the memory
    required per task; the Parquet output is several times smaller. Files are sorted by
    ``time_column``, so time filters can also skip row groups within a daily partition.
    """
    warehouse.replace_partitions(
        table, source_df, sort_by=[time_column], file_bytes=target_file_bytes
    )
    verify_copy(warehouse, table, source_df)


def verify_copy(warehouse: Warehouse, table: Table, source_df: DataFrame) -> None:
    """Raise if any source partition has a different row count or checksum in ``table``."""
    mismatched_partitions = find_mismatched_partitions(
        table, source_df, partial(warehouse.read, table)
    )
    if mismatched_partitions:
        partition_names = ", ".join(map(str, mismatched_partitions))
        raise CompactionError(
            f"{table.name} differs from its source in: {partition_names}"
        )


def find_mismatched_partitions(
    table: Table, source_df: DataFrame, read_target: Callable[[Column], DataFrame]
) -> list:
    """Return the partitions of ``source_df`` that differ from those read by ``read_target``."""
    expected = _compute_partition_checksums(table, source_df)
    actual = _compute_partition_checksums(
        table, read_target(table.partitioning.is_in(expected))
    )
    return [
        partition
        for partition in expected
        if actual.get(partition) != expected[partition]
    ]


def _compute_partition_checksums(table: Table, df: DataFrame) -> dict:
    """Return each partition's row count and hash sum, which detects duplicates but ignores order."""
    checksum = F.sum(F.xxhash64(*table.columns).cast("decimal(20, 0)"))
    partition_stats = df.groupBy(table.partitioning.value()).agg(F.count("*"), checksum)
    return {
        partition: fingerprint for partition, *fingerprint in partition_stats.collect()
    }


def summarize_daily_partitions(stored_clicks: DataFrame) -> DataFrame:
    """Compute daily statistics, including file counts, from a scan of the compacted click table."""
    daily_stats = stored_clicks.groupBy("event_date").agg(
        F.count("*").alias("row_count"),
        sum_or_zero(F.octet_length("url")).alias("url_bytes"),
        F.min("click_ts").alias("first_ts"),
        F.max("click_ts").alias("last_ts"),
    )
    key_columns = ["event_date", "click_id"]
    id_counts = (
        repartition_by_keys(
            stored_clicks.select(*key_columns).dropna(subset="click_id"),
            key_columns,
            stored_clicks.count(),
        )
        .groupBy("event_date")
        .agg(F.count_distinct("click_id").alias("distinct_ids"))
    )
    file_counts = (
        stored_clicks.select("event_date", F.input_file_name().alias("file"))
        .groupBy("event_date")
        .agg(F.count_distinct("file").alias("file_count"))
    )
    return join_lookup(
        join_lookup(daily_stats, file_counts, ["event_date"]),
        id_counts,
        ["event_date"],
        "left",
    ).select(
        "event_date",
        "row_count",
        F.zeroifnull("distinct_ids").alias("distinct_ids"),
        "url_bytes",
        "first_ts",
        "last_ts",
        "file_count",
    )


def clicks_compact_by_day(
    spark: SparkSession,
    data: EventStore,
    warehouse: Warehouse | None = None,
    target_file_bytes: int = 512 * 1024 * 1024,
) -> DataFrame:
    """Compact the stored clicks into ``clicks_by_day`` and summarize each daily partition.

    Streams write several files per micro-batch. Reports read a few large, sorted files much faster.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    clicks = read_events(spark, data, CLICKS)
    compact(warehouse, CLICKS_BY_DAY, clicks, "click_ts", target_file_bytes)
    return summarize_daily_partitions(warehouse.scan(CLICKS_BY_DAY))
