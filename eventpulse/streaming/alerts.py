"""Alert streams: one row per fatal error, written in the micro-batch in which it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.plans.alerts import FATAL, build_fatal_alerts
from eventpulse.sources.tables import ALERTS, POSITION_COLUMNS, Table, by_day
from eventpulse.sources.topics import ERRORS, decode, may_contain
from eventpulse.sources.warehouse import Warehouse
from eventpulse.streaming.runner import StreamRunner, run_available_now

ALERT_TRAIL = Table(
    "alert_trail",
    {
        **POSITION_COLUMNS,
        "description": "STRING",
        "alert_timestamp": "TIMESTAMP",
        "run_no": "INT",
    },
    by_day("alert_timestamp"),
)


def read_alert_stream(runner: StreamRunner, table: Table) -> DataFrame:
    """Read fatal errors with their alert columns for the query that writes to ``table``."""
    return build_fatal_alerts(
        decode(runner.records(ERRORS, table).filter(may_contain(FATAL)), ERRORS)
    )


def start_alerts(runner: StreamRunner) -> None:
    """Append an alert with a random UUID per fatal error, including duplicate and late messages."""
    runner.append(
        ALERTS, read_alert_stream(runner, ALERTS).withColumn("alert_id", F.uuid())
    )


def start_alert_trail(runner: StreamRunner, run_no: int = 1) -> None:
    """Append each alert with its message partition, offset and run number.

    This audit trail shows which messages were skipped at startup or caught up on after a restart.
    """
    runner.append(
        ALERT_TRAIL,
        read_alert_stream(runner, ALERT_TRAIL).withColumn("run_no", F.lit(run_no)),
    )


def fatal_alerts_stream(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream an alert for every fatal error into ``alerts``.

    There is no window or watermark, so an alert never waits for later messages.
    """
    return run_available_now(start_alerts, spark, data, warehouse).read(ALERTS)
