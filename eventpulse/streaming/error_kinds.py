"""Detection of error kinds that a service has never logged before.

A bad release often produces a new message long before it affects error counts. An error kind is the
template of a message's headline (its first line), so a different number, host or pool doesn't count
as a new kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpulse.functions.text import extract_error_signature
from eventpulse.models.templates import assign_templates, normalize_message
from eventpulse.operators.joins import join_lookup, union_all
from eventpulse.session import materialize, scratch_scope
from eventpulse.sources.recorded import read_events
from eventpulse.sources.tables import Table, by_hash
from eventpulse.sources.topics import ERRORS
from eventpulse.sources.warehouse import Warehouse
from eventpulse.streaming.runner import StreamRunner, run_available_now

# One row per service and normalized headline. ``announced_at`` is the broker timestamp of the first
# message of a new kind; it is null for variants of a known kind and for historical errors.
ERROR_KINDS = Table(
    "error_headlines",
    {
        "service_name": "STRING",
        "headline": "STRING",
        "signature": "STRING",
        "announced_at": "TIMESTAMP",
    },
    by_hash("service_name"),
)
_KEY_COLUMNS = ["service_name", "headline"]


def announce_kinds(
    warehouse: Warehouse, messages: DataFrame, _batch_no: int = 0
) -> None:
    """Append unseen headlines from decoded ``messages``, setting ``announced_at`` for new kinds.

    Templates are mined from existing and unseen headlines across all services, since an unseen
    headline may reveal that a token is a variable. Most batches have no unseen headlines and skip
    template mining.
    """
    headline = normalize_message(F.substring_index("error_message", "\n", 1)).alias(
        "headline"
    )
    batch_headlines = messages.groupBy("service_name", headline).agg(
        F.min(extract_error_signature("error_message")).alias("signature"),
        F.min("broker_ts").alias("announced_at"),
    )
    existing = warehouse.read(ERROR_KINDS).select(*_KEY_COLUMNS)
    with scratch_scope():
        unseen = materialize(
            join_lookup(batch_headlines, existing, _KEY_COLUMNS, "left_anti")
        )
        if not unseen.filter(F.isnotnull("announced_at")).isEmpty():
            unseen = materialize(_suppress_template_variants(unseen, existing))
        warehouse.append(ERROR_KINDS, unseen)


def _suppress_template_variants(unseen: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep ``announced_at`` only for the first headline of each template new to its service."""
    combined = union_all([unseen, existing.withColumn("is_stored", F.lit(True))])
    template_window = Window.partitionBy("service_name", "template_id").orderBy(
        F.asc_nulls_first("announced_at"), "headline"
    )
    is_first = F.row_number().over(template_window) == 1
    return (
        assign_templates(combined.withColumn("error_message", F.col("headline")))
        .withColumn("announced_at", F.when(is_first, F.col("announced_at")))
        .filter(F.isnull("is_stored"))
    )


def seed_known_error_kinds(warehouse: Warehouse, errors: DataFrame) -> None:
    """Mark the kinds in historical ``errors`` as known so they are never reported as new."""
    announce_kinds(
        warehouse, errors.withColumn("broker_ts", F.lit(None).cast("timestamp"))
    )


def start_error_kinds(runner: StreamRunner) -> None:
    """Record each service's error kinds in ``error_headlines`` as they first appear."""
    messages = runner.events(
        ERRORS, ERROR_KINDS, only=["service_name", "error_message"]
    )
    runner.each_batch(ERROR_KINDS, messages, announce_kinds)


def new_error_kinds_stream(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Seed known kinds from historical errors, then stream new kinds from the error topic."""
    warehouse = warehouse or Warehouse.scratch(spark)
    if warehouse.read(ERROR_KINDS).isEmpty():
        seed_known_error_kinds(warehouse, read_events(spark, data, ERRORS))
    run_available_now(start_error_kinds, spark, data, warehouse)
    return (
        warehouse.read(ERROR_KINDS).filter(F.isnotnull("announced_at")).drop("headline")
    )
