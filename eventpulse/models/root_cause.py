"""Rank the likely root causes of multi-service outages.

Each service is scored on three signals: how early it failed, its share of fatal errors, and whether
the other failing services also failed in earlier outages that tickets attributed to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpulse.functions.clock import (
    MINUTE,
    seconds_between,
    shift_time,
    time_bucket_start,
)
from eventpulse.operators.sessions import with_session_no
from eventpulse.operators.spans import join_points_to_spans
from eventpulse.plans.reliability.services import (
    count_errors_by_minute,
    count_observed_minutes,
)
from eventpulse.session import materialize
from eventpulse.sources.recorded import EventStore, read_events, read_incidents
from eventpulse.sources.topics import ERRORS

# A service is failing when it sustains this multiple of its average error rate for several minutes.
SURGE_FACTOR = 3
SURGE_MINUTES = 5
# Maximum gap between failures in the same outage.
OUTAGE_GAP = 5 * MINUTE
# Ticket timestamps are approximate, so a failure may start this long before its ticket.
TICKET_TOLERANCE = 10 * MINUTE
# Half-life of the onset score, measured from the first failure in the outage.
ONSET_HALF_LIFE_SECONDS = 120
SCORE_WEIGHTS = {"onset_score": 0.3, "severity_score": 0.4, "dependency_score": 0.3}

_FAILURE_KEY = ["outage_start", "service_name"]


def find_concurrent_failures(errors: DataFrame) -> DataFrame:
    """Return one row per service in each multi-service outage, with ``onset`` and error counts."""
    failing_minutes = materialize(_find_failing_minutes(errors))
    outage_window = Window.partitionBy("session_no")
    return (
        with_session_no(failing_minutes, [], "minute_start", OUTAGE_GAP)
        .groupBy("session_no", "service_name")
        .agg(
            F.min("minute_start").alias("onset"),
            F.max("minute_start").alias("last_minute"),
            F.sum("errors").alias("error_rows"),
            F.sum("fatals").alias("fatal_rows"),
        )
        .withColumns(
            {
                "outage_start": F.min("onset").over(outage_window),
                "outage_end": shift_time(
                    F.max("last_minute").over(outage_window), MINUTE
                ),
                "services": F.count("*").over(outage_window),
            }
        )
        .filter(F.col("services") > 1)
        .drop("session_no", "last_minute")
    )


def _find_failing_minutes(errors: DataFrame) -> DataFrame:
    counts = count_errors_by_minute(errors.filter(F.isnotnull("service_name")))
    service_window = Window.partitionBy("service_name")
    lookahead_window = service_window.orderBy("minute").rangeBetween(
        0, SURGE_MINUTES - 1
    )
    rate = F.col("rate")
    expected_errors = SURGE_MINUTES * rate
    # The square root term allows for Poisson noise, which matters for low-volume services.
    is_sustained = F.col("surge") > 2 + SURGE_FACTOR * expected_errors + F.sqrt(
        expected_errors
    )
    return (
        counts.withColumn(
            "rate",
            F.sum("errors").over(service_window)
            / count_observed_minutes(counts).scalar(),
        )
        .withColumn("surge", F.sum("errors").over(lookahead_window))
        .filter((F.col("errors") >= SURGE_FACTOR * rate) & is_sustained)
        .withColumn("minute_start", time_bucket_start("minute", MINUTE))
    )


def with_ticket(failures: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``has_ticket`` and ``confirmed_at``, the time when both outage and ticket had ended."""
    last_outage_end = failures.select(F.max("outage_end")).scalar()
    spans = incidents.withColumns(
        {
            "span_start": shift_time("started_at", -TICKET_TOLERANCE),
            "span_end": F.coalesce("ended_at", last_outage_end),
        }
    )
    confirmed_at = F.when(F.isnotnull("ended_at"), F.greatest("outage_end", "ended_at"))
    tickets = (
        join_points_to_spans(failures, "onset", spans, ["service_name"])
        .groupBy(*_FAILURE_KEY)
        .agg(F.lit(True).alias("has_ticket"), F.min(confirmed_at).alias("confirmed_at"))
    )
    return failures.join(tickets, _FAILURE_KEY, "left").fillna({"has_ticket": False})


def learn_dependencies(failures: DataFrame) -> DataFrame:
    """Return each ``follower`` service that failed during outages attributed to an ``origin``.

    ``sightings`` lists the confirmation times of those outages, and ``outages`` those of all the
    origin's outages. Multi-service outages never overlap, so the arrays grow with elapsed time
    rather than event volume.
    """
    origins = (
        failures.filter(F.isnotnull("confirmed_at"))
        .groupBy("outage_start")
        .agg(F.min(F.struct("onset", "service_name", "confirmed_at")).alias("blamed"))
        .select(
            "outage_start",
            F.col("blamed.service_name").alias("origin"),
            "blamed.confirmed_at",
        )
    )
    outages = origins.groupBy("origin").agg(
        F.collect_list("confirmed_at").alias("outages")
    )
    return (
        failures.filter(~F.col("has_ticket"))
        .select("outage_start", F.col("service_name").alias("follower"))
        .join(origins, "outage_start")
        .groupBy("origin", "follower")
        .agg(F.collect_list("confirmed_at").alias("sightings"))
        .join(outages, "origin")
    )


def dependency_confidence(as_of: Column) -> Column:
    """Return the share of an origin's outages confirmed by ``as_of`` that involved the follower.

    A pseudo-count of one in the denominator keeps a single co-occurrence from giving full confidence.
    """
    cooccurrence_count, outage_count = (
        F.size(F.filter(column, lambda ts: ts <= as_of))
        for column in ("sightings", "outages")
    )
    return cooccurrence_count / (outage_count + 1)


def _score_explanations(failures: DataFrame) -> DataFrame:
    """Score each failure as a cause (``explains``) and an effect (``is_explained``) in its outage."""
    zero = F.lit(0.0)
    stacked_roles = F.stack(
        F.lit(2), "origin", "trust", zero, "follower", zero, "trust"
    )
    followers, origins = (
        failures.select("outage_start", F.col("service_name").alias(role))
        for role in ("follower", "origin")
    )
    return (
        followers.join(learn_dependencies(failures), "follower")
        .join(origins, ["outage_start", "origin"], "left_semi")
        .withColumn("trust", dependency_confidence(F.col("outage_start")))
        .select("outage_start", stacked_roles.alias("service_name", "leads", "follows"))
        .groupBy(*_FAILURE_KEY)
        .agg(F.sum("leads").alias("explains"), F.max("follows").alias("is_explained"))
    )


def rank_root_causes(errors: DataFrame, incidents: DataFrame) -> DataFrame:
    """Score the services in each multi-service outage from 0 to 1 and rank them.

    ``origin_rank`` 1 is the most likely root cause. Scoring uses only tickets closed before the
    outage began. Its own tickets only populate ``has_ticket``, for evaluating the ranking.
    """
    failures = materialize(with_ticket(find_concurrent_failures(errors), incidents))
    outage_window = Window.partitionBy("outage_start")
    onset_delay = seconds_between("outage_start", "onset")
    net_influence = F.col("explains") / (F.col("services") - 1) - F.col("is_explained")
    rank_window = outage_window.orderBy(F.desc("score"), "service_name")
    return (
        failures.join(_score_explanations(failures), _FAILURE_KEY, "left")
        .select(
            "outage_start",
            "outage_end",
            "service_name",
            "onset",
            "error_rows",
            "fatal_rows",
            "has_ticket",
            F.pow(0.5, onset_delay / ONSET_HALF_LIFE_SECONDS).alias("onset_score"),
            (F.col("fatal_rows") / (1 + F.sum("fatal_rows").over(outage_window))).alias(
                "severity_score"
            ),
            ((1 + F.zeroifnull(net_influence)) / 2).alias("dependency_score"),
        )
        .withColumn(
            "score",
            sum(weight * F.col(signal) for signal, weight in SCORE_WEIGHTS.items()),
        )
        .withColumn("origin_rank", F.row_number().over(rank_window))
    )


def incident_root_cause(spark: SparkSession, data: EventStore) -> DataFrame:
    """Rank the services in each multi-service outage by root cause likelihood.

    Use the ranking to decide which team to page first when many services alert at once.
    """
    return rank_root_causes(
        read_events(spark, data, ERRORS), read_incidents(spark, data)
    )
