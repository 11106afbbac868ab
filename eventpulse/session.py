"""SparkSession setup, scoped configuration and shared storage for intermediate results."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer shuffled hash join to sort-merge join when every partition of one side fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column operation makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark's default INT96 timestamps have no statistics, which prevents row group pruning by time.
PARQUET_WRITE_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Shuffle files aren't reused once a result is materialized, so they can be deleted immediately.
_STEP_CONF = {
    **PARQUET_WRITE_CONF,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# For checkpoints on local disk, where the default file manager spawns several shell processes per
# rename and Hadoop already checksums every file. Do not use on shared mounts.
LOCAL_DISK_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults, overridden by ``conf``."""
    settings = {**SESSION_DEFAULTS, **(conf or {})}
    return SparkSession.builder.appName("eventpulse").config(map=settings).getOrCreate()


@contextmanager
def scoped_conf(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors don't need to import it.

    Those functions may use their own module and installed packages, but no other library module.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on one machine may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventpulse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, deleted by any enclosing ``scratch_scope``."""
    path = f"{get_shared_folder(spark)}/eventpulse/{prefix}-{uuid.uuid4().hex}"

    def delete_path() -> None:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)

    register_cleanup(delete_path)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the intermediate results and scratch warehouses created in the block.

    DataFrames that read them must be consumed before the block exits.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Run ``callback`` when the enclosing ``scratch_scope`` exits. No-op outside a scope."""
    if (stack := _cleanup_stack.get()) is not None:
        stack.callback(callback)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to a new ``path`` (a scratch path by default) and read it back.

    Unlike a cache, the files survive executor loss. They also give Spark accurate size statistics,
    so a later join broadcasts the result only if it is under the broadcast threshold.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "step")
    with scoped_conf(spark, _STEP_CONF):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Like ``materialize``, but bucketed by ``key`` so a join on it shuffles only the other side.

    Bucketing metadata requires the catalog, so an external table is created and then dropped once
    resolved. ``rows`` should be partitioned to match, or every task writes to every bucket.
    """
    spark = rows.sparkSession
    table_name = f"spark_catalog.default.step_{uuid.uuid4().hex}"
    path = qualify_path(spark, new_scratch_path(spark, "step"))
    with scoped_conf(spark, _STEP_CONF):
        rows.write.bucketBy(num_buckets, key).saveAsTable(
            table_name, "parquet", path=path
        )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_locally(rows: DataFrame) -> DataFrame:
    """Collect a small result to the driver and return a local DataFrame, avoiding further jobs."""
    return rows.sparkSession.createDataFrame(rows.toArrow(), rows.schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block; lost partitions are recomputed.

    This leaves no files behind, so it suits the micro-batches of a long-running stream.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists on its Hadoop-compatible file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names directly under ``path``, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [entry.getPath().getName() for entry in entries]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
