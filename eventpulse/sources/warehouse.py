"""Read and write operations for the tables in a catalog namespace."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpulse.operators.joins import join_lookup, union_all
from eventpulse.session import (
    PARQUET_WRITE_CONF,
    list_folder,
    new_scratch_path,
    materialize,
    register_cleanup,
    path_exists,
    qualify_path,
    scoped_conf,
)
from eventpulse.sources.layout import repartition_by_file_size
from eventpulse.sources.tables import Table
from eventpulse.sources.topics import to_ddl_schema

ICEBERG = "iceberg"


@dataclass(frozen=True)
class Warehouse:
    """The tables and streaming checkpoints of one deployment.

    ``namespace`` may be catalog-qualified. File-based tables are stored in directories under
    ``location``, so a new session can recover their data even if its catalog starts empty.
    Iceberg table locations are managed by their catalog.
    """

    spark: SparkSession
    namespace: str
    location: str
    checkpoint_root: str
    provider: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory for a standalone job."""
        root = new_scratch_path(spark, "warehouse")
        namespace = f"scratch_{uuid.uuid4().hex}"
        register_cleanup(
            lambda: spark.sql(f"DROP NAMESPACE IF EXISTS {namespace} CASCADE")
        )
        return cls(spark, namespace, f"{root}/tables", f"{root}/checkpoints")

    def on(self, spark: SparkSession) -> Warehouse:
        """Return a copy of this warehouse bound to another session, such as a micro-batch's."""
        return replace(self, spark=spark)

    def name_of(self, table: Table) -> str:
        """Return the qualified name of ``table``."""
        return f"{self.namespace}.{table.name}"

    def create_statement(self, table: Table) -> str:
        """Return the ``CREATE TABLE`` statement for ``table``."""
        partitioning = table.partitioning
        schema = to_ddl_schema(
            {**table.columns, partitioning.column: partitioning.data_type}
        )
        if self.provider == ICEBERG:
            storage_clause = "TBLPROPERTIES ('format-version' = '2')"
        else:
            storage_clause = self._location_clause(self._folder(table))
        return (
            f"CREATE TABLE IF NOT EXISTS {self.name_of(table)} ({schema}) "
            f"USING {self.provider} PARTITIONED BY ({partitioning.column}) {storage_clause}"
        )

    def create(self, table: Table) -> str:
        """Create ``table`` and its namespace if missing, preserving data, and return its name."""
        name = self.name_of(table)
        if not self.spark.catalog.tableExists(name):
            is_file_based = self.provider != ICEBERG
            has_files = is_file_based and path_exists(self.spark, self._folder(table))
            location = self._location_clause(self.location) if is_file_based else ""
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} {location}"
            )
            self.spark.sql(self.create_statement(table))
            # A streaming file sink's metadata log already lists the table's partitions.
            if has_files and not self._is_owned_by_stream(table):
                self.spark.catalog.recoverPartitions(name)
        return name

    def has(self, table: Table) -> bool:
        """Return whether ``table`` exists, without creating it."""
        if self.provider == ICEBERG:
            return self.spark.catalog.tableExists(self.name_of(table))
        return path_exists(self.spark, self._folder(table))

    def checkpoint_of(self, table: Table) -> str:
        """Return the checkpoint location of the streaming query that writes to ``table``."""
        return f"{self.checkpoint_root}/{table.name}"

    def is_streamed(self, table: Table) -> bool:
        """Return whether a streaming query has ever been started for ``table``."""
        return path_exists(self.spark, self.checkpoint_of(table))

    def _is_owned_by_stream(self, table: Table) -> bool:
        """Return whether a file sink metadata log controls which files of ``table`` are visible."""
        metadata_path = f"{self._folder(table)}/_spark_metadata"
        return self.provider != ICEBERG and path_exists(self.spark, metadata_path)

    def scan(self, table: Table) -> DataFrame:
        """Refresh and read ``table`` with corrections applied, including its partition column."""
        name = self.create(table)
        self.spark.catalog.refreshTable(name)
        df = self.spark.table(name)
        if table.key and self.has(table.corrections):
            corrections = self.scan(table.corrections)
            key = [*table.key, table.partitioning.column]
            # Unlike a join, a union and window let date and key predicates be pushed down to both
            # table scans.
            combined = union_all(
                [df, corrections.withColumn("_is_correction", F.lit(True))]
            )
            row_num = F.row_number().over(
                Window.partitionBy(key).orderBy(F.desc("_is_correction"))
            )
            df = (
                combined.withColumn("_place", row_num)
                .filter("_place = 1")
                .select(df.columns)
            )
        return df

    def days(self, table: Table) -> list[date]:
        """List the date partitions of ``table``, newest first, without reading data files."""
        column = table.partitioning.column
        if self.provider == ICEBERG:
            partitions = self.spark.table(f"{self.name_of(table)}.partitions")
            days = [
                day
                for (day,) in partitions.select(f"partition.{column}")
                .dropna()
                .collect()
            ]
        else:
            listing = " ".join(list_folder(self.spark, self._folder(table)))
            date_strings = re.findall(rf"{column}=(?!0000)(\d{{4}}-\d\d-\d\d)", listing)
            days = map(date.fromisoformat, date_strings)
        return sorted(days, reverse=True)

    def read(self, table: Table, predicate: Column | None = None) -> DataFrame:
        """Read the declared columns of ``table``; ``predicate`` may use its partition column."""
        df = self.scan(table)
        return (df if predicate is None else df.filter(predicate)).select(
            *table.columns
        )

    def read_days(
        self, table: Table, start: date, end: date | None = None
    ) -> DataFrame:
        """Read an inclusive date range from a date-partitioned table, pruning other partitions."""
        day = F.col(table.partitioning.column)
        return self.read(
            table, day >= start if end is None else day.between(start, end)
        )

    def partitions_of(self, table: Table, df: DataFrame) -> Column:
        """Return a predicate matching the partitions of ``table`` that the rows of ``df`` map to.

        Collects one value per partition, so at most one per calendar day or hash bucket.
        """
        partitions = df.select(table.partitioning.value()).distinct().collect()
        return table.partitioning.is_in([value for (value,) in partitions])

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to ``table``."""
        self._insert(table, df, overwrite=False)

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        sort_by: Sequence[str] = (),
        file_bytes: int | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged.

        If set, ``file_bytes`` is the approximate maximum uncompressed size of each file, and
        ``df`` is evaluated twice.
        """
        self._insert(table, df, overwrite=True, sort_by=sort_by, file_bytes=file_bytes)

    def empty_partition(self, table: Table, value: int) -> None:
        """Truncate the partition of ``table`` with the given integer ``value``."""
        target = (
            f"{self.create(table)} PARTITION ({table.partitioning.column} = {value:d})"
        )
        nulls = ", ".join(["NULL"] * len(table.columns))
        with scoped_conf(
            self.spark, {"spark.sql.sources.partitionOverwriteMode": "static"}
        ):
            self.spark.sql(f"INSERT OVERWRITE {target} SELECT {nulls} WHERE FALSE")

    def append_missing(
        self,
        table: Table,
        df: DataFrame,
        keys: Sequence[str],
        among: Column | None = None,
    ) -> None:
        """Idempotently append the rows of ``df`` whose ``keys`` are not yet in ``table``.

        Rows with equal keys must map to the same partition, as only the affected partitions are
        checked; the ``among`` predicate narrows the check further. ``df`` is evaluated twice, so
        cache or materialize it if it is expensive to compute.
        """
        if not self.scan(table).isEmpty():
            existing = self.read(table, self.partitions_of(table, df))
            if among is not None:
                existing = existing.filter(among)
            df = join_lookup(df, existing.select(*keys).distinct(), keys, "left_anti")
        self.append(table, df)

    def upsert(self, table: Table, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` into ``table`` on ``keys``, rewriting only the affected partitions.

        Rows with equal keys must map to the same partition. Streaming file sink output can't be
        rewritten, so upserts to such a table go to its corrections table.
        """
        if table.key and self._is_owned_by_stream(table):
            table = table.corrections
        df = df.select(*table.columns)
        if not self.scan(table).isEmpty():
            df = materialize(df)
            existing = self.read(table, self.partitions_of(table, df))
            df = df.unionByName(
                join_lookup(existing, df.select(*keys), keys, "left_anti")
            )
        self.replace_partitions(table, df, sort_by=keys)

    def _insert(
        self,
        table: Table,
        df: DataFrame,
        overwrite: bool,
        sort_by: Sequence[str] = (),
        file_bytes: int | None = None,
    ) -> None:
        name = self.create(table)
        if self._is_owned_by_stream(table):
            raise ValueError(
                f"{name} is written by a stream, and readers see only the files in that stream's "
                "log. Write to another warehouse, or use Iceberg tables."
            )
        partition_col = table.partitioning.column
        if file_bytes is None:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            output = table.rows_to_write(df).hint("rebalance", partition_col)
        else:
            output = repartition_by_file_size(
                table.rows_to_write(df), partition_col, file_bytes
            )
        conf = {
            **PARQUET_WRITE_CONF,
            "spark.sql.sources.partitionOverwriteMode": "dynamic",
        }
        with scoped_conf(df.sparkSession, conf):
            output.sortWithinPartitions(partition_col, *sort_by).write.insertInto(
                name, overwrite
            )

    def _folder(self, table: Table) -> str:
        return f"{self.location}/{table.name}"

    def _location_clause(self, path: str) -> str:
        escaped_path = qualify_path(self.spark, path).replace("'", r"\'")
        return f"LOCATION '{escaped_path}'"
