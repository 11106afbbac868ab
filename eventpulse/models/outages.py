"""Detect service outages from error patterns with a classifier trained on recorded incidents."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpulse.functions.clock import (
    MINUTE,
    floor_time,
    timestamp_literal,
    to_micros,
    micros_between,
    shift_time,
)
from eventpulse.functions.columns import all_not_null
from eventpulse.models.logistic import Features, LogisticModel
from eventpulse.models.store import load_model, save_model
from eventpulse.operators.joins import join_lookup
from eventpulse.operators.spans import join_points_to_spans
from eventpulse.plans.alerts import WARN, is_fatal
from eventpulse.sample_week import TRAINING_END
from eventpulse.session import materialize
from eventpulse.sources.recorded import EventStore, read_events, read_incidents
from eventpulse.sources.tables import Table, by_hash
from eventpulse.sources.topics import ERRORS
from eventpulse.sources.warehouse import Warehouse

MODEL_NAME = "incident_classifier"
BUCKET_DURATION = 5 * MINUTE

# Model state that grows with the number of services: the share of each service's training buckets
# covered by a ticket. The table has a single partition, so every fit overwrites it entirely.
TICKET_SHARES = Table(
    "service_ticket_shares",
    {"service_name": "STRING", "ticket_share": "DOUBLE"},
    by_hash("service_name", buckets=1),
)

_BUCKET_KEY = ["service_name", "bucket_start"]
# Pseudo-count of unticketed buckets per service, so that a small sample can't yield a high share.
_PRIOR_BUCKETS = 50


def build_features() -> Features:
    """Return the feature expressions for an error bucket.

    A faulty service logs fatal errors steadily, while a downstream service logs many errors but
    few fatal ones. The ticket share controls for tickets that were never closed, which would
    otherwise train the model to classify ordinary errors as outages.
    """
    smoothed_rows = F.col("error_rows") + 1
    return {
        "errors": F.ln("error_rows"),
        "fatals": F.log1p("fatals"),
        "fatal_share": F.col("fatals") / smoothed_rows,
        "warning_share": F.col("warnings") / smoothed_rows,
        "busy_share": F.col("busy_share"),
        "errors_before": F.log1p(F.zeroifnull("errors_before")),
        "fatals_before": F.log1p(F.zeroifnull("fatals_before")),
        "ticket_share": F.zeroifnull("ticket_share"),
    }


def build_error_buckets(errors: DataFrame) -> DataFrame:
    """Aggregate errors into five-minute buckets per service, without leaking future data."""
    bucket_micros = to_micros(BUCKET_DURATION)
    service_window = Window.partitionBy("service_name").orderBy(
        F.unix_micros("bucket_start")
    )
    previous_bucket = service_window.rangeBetween(-bucket_micros, -bucket_micros)
    return (
        errors.filter(all_not_null("service_name", "error_ts"))
        .groupBy(
            "service_name",
            floor_time("error_ts", BUCKET_DURATION).alias("bucket_start"),
        )
        .agg(
            F.count("*").alias("error_rows"),
            F.count_if(is_fatal()).alias("fatals"),
            F.count_if(F.col("severity") == WARN).alias("warnings"),
            (
                micros_between(F.min("error_ts"), F.max("error_ts")) / bucket_micros
            ).alias("busy_share"),
        )
        .withColumns(
            {
                "errors_before": F.sum("error_rows").over(previous_bucket),
                "fatals_before": F.sum("fatals").over(previous_bucket),
            }
        )
    )


def with_outage_label(buckets: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``label``: whether an incident for the service overlaps the bucket.

    Open incidents extend through the last bucket.
    """
    last_bucket_end = buckets.select(
        shift_time(F.max("bucket_start"), BUCKET_DURATION)
    ).scalar()
    spans = incidents.select(
        "service_name",
        floor_time("started_at", BUCKET_DURATION).alias("span_start"),
        F.coalesce("ended_at", last_bucket_end).alias("span_end"),
    )
    matched = join_points_to_spans(
        buckets.select(*_BUCKET_KEY), "bucket_start", spans, ["service_name"]
    )
    labels = matched.select(*_BUCKET_KEY, F.lit(True).alias("label")).distinct()
    return buckets.join(labels, _BUCKET_KEY, "left").fillna({"label": False})


def fit_outage_model(warehouse: Warehouse, examples: DataFrame) -> None:
    """Fit the model on labelled buckets and save it to ``warehouse``."""
    share = F.count_if("label") / (F.count("*") + _PRIOR_BUCKETS)
    ticket_shares = examples.groupBy("service_name").agg(share.alias("ticket_share"))
    warehouse.replace_partitions(TICKET_SHARES, ticket_shares)
    model = LogisticModel.fit(_with_ticket_share(warehouse, examples), build_features())
    save_model(warehouse, MODEL_NAME, model)


def with_outage_score(warehouse: Warehouse, buckets: DataFrame) -> DataFrame:
    """Add ``score``, the outage probability predicted by the model saved in ``warehouse``."""
    score = load_model(warehouse, MODEL_NAME, LogisticModel).score(build_features())
    return _with_ticket_share(warehouse, buckets).select(
        *buckets.columns, score.alias("score")
    )


def _with_ticket_share(warehouse: Warehouse, buckets: DataFrame) -> DataFrame:
    return join_lookup(buckets, warehouse.read(TICKET_SHARES), ["service_name"], "left")


def incident_classifier(
    spark: SparkSession,
    data: EventStore,
    warehouse: Warehouse | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Fit the outage model on buckets before ``training_end``, save it, and score later buckets.

    The score is a candidate to replace the fatal-error rule, which fires even on isolated errors.
    """
    buckets = build_error_buckets(read_events(spark, data, ERRORS))
    examples = materialize(with_outage_label(buckets, read_incidents(spark, data)))
    is_training = F.col("bucket_start") < timestamp_literal(training_end)
    warehouse = warehouse or Warehouse.scratch(spark)
    fit_outage_model(warehouse, examples.filter(is_training))
    scored = with_outage_score(warehouse, examples.filter(~is_training))
    return scored.select(*_BUCKET_KEY, "error_rows", "label", "score")
