"""The fatal-error alert rule and deterministic IDs for idempotent alerting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Severity levels reported by services.
WARN = "WARN"
ERROR = "ERROR"
FATAL = "FATAL"


def is_fatal() -> Column:
    """Return whether the severity is exactly ``FATAL`` (case-sensitive, without trimming)."""
    return F.col("severity") == FATAL


def build_fatal_alerts(errors: DataFrame) -> DataFrame:
    """Filter a batch or stream to fatal errors and add all alert columns except the ID.

    An error with a null service or message still raises an alert, with a null description.
    """
    return errors.filter(is_fatal()).withColumns(
        {
            "alert_type": F.lit("FATAL_ERROR"),
            "description": F.concat(
                F.lit("Fatal error in service: "),
                "service_name",
                F.lit(" - "),
                "error_message",
            ),
            "alert_timestamp": F.col("error_ts"),
            "metric_value": F.lit(1.0),
        }
    )


def stable_alert_id(*key_cols: str) -> Column:
    """Hash the alert type, timestamp and ``key_cols`` into an ID that is stable across reruns.

    JSON serialization distinguishes nulls from empty strings and preserves field boundaries.
    """
    alert_micros = F.unix_micros("alert_timestamp").alias("alert_micros")
    return F.sha2(F.to_json(F.struct("alert_type", alert_micros, *key_cols)), 256)
