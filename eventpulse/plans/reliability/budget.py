"""Error budget burn rates: how fast each service consumes the failures that its SLO allows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.clock import MINUTE, epoch_minute, time_bucket_start
from eventpulse.functions.columns import sum_or_zero
from eventpulse.functions.text import normalize_lower
from eventpulse.operators.baselines import with_rolling_aggregates
from eventpulse.operators.joins import union_all
from eventpulse.plans.alerts import ERROR, FATAL
from eventpulse.plans.reliability.services import count_errors_by_minute
from eventpulse.sources.recorded import EventStore, read_events, read_requests
from eventpulse.sources.topics import ERRORS

# Trailing window lengths. The long window confirms that the burn is significant, and the short
# window that it is ongoing.
WINDOW_MINUTES = {"short": 5, "long": 60}
# At this rate, one hour consumes 2% of a 30-day error budget.
PAGING_BURN_RATE = 14.4


def count_requests_by_minute(request_metrics: DataFrame) -> DataFrame:
    """Sum ``requests`` per service and minute, ignoring duplicate rows and counter resets."""
    return (
        request_metrics.filter((F.col("requests") > 0) & F.isnotnull("minute_start"))
        .distinct()
        .groupBy(_normalized_service_name(), epoch_minute("minute_start"))
        .agg(F.sum("requests").alias("requests"))
    )


def _normalized_service_name() -> Column:
    return normalize_lower("service_name", "unknown").alias("service_name")


def compute_burn_rates(
    errors: DataFrame, request_metrics: DataFrame, budget: float
) -> DataFrame:
    """Compute burn rates for each service and minute with a failure (``ERROR`` or ``FATAL``).

    The burn rate is failures per request divided by ``budget``. Minutes without request metrics
    are excluded from the rate, so it is null for a window with no request metrics.
    """
    if budget <= 0:
        raise ValueError("The budget must be positive.")
    failures = errors.filter(F.col("severity").isin(ERROR, FATAL)).withColumn(
        "service_name", _normalized_service_name()
    )
    counts = (
        union_all(
            [
                count_errors_by_minute(failures),
                count_requests_by_minute(request_metrics),
            ]
        )
        .groupBy("service_name", "minute")
        .agg(
            sum_or_zero("errors").alias("failures"), F.sum("requests").alias("requests")
        )
        .withColumn("measured", F.when(F.isnotnull("requests"), F.col("failures")))
    )
    aggs = {
        f"{name}_{column}": (F.sum(column), 1 - minutes, 0)
        for name, minutes in WINDOW_MINUTES.items()
        for column in ("measured", "requests")
    }
    short_burn, long_burn = (
        F.try_divide(f"{name}_measured", f"{name}_requests") / budget
        for name in WINDOW_MINUTES
    )
    should_page = (short_burn > PAGING_BURN_RATE) & (long_burn > PAGING_BURN_RATE)
    failure_minutes = with_rolling_aggregates(counts, ["service_name"], aggs).filter(
        F.col("failures") > 0
    )
    return failure_minutes.select(
        "service_name",
        time_bucket_start("minute", MINUTE).alias("minute_start"),
        "failures",
        short_burn.alias("short_burn"),
        long_burn.alias("long_burn"),
        should_page.eqNullSafe(True).alias("should_page"),
    )


def error_budget_burn(
    spark: SparkSession, data: EventStore, budget: float = 0.01
) -> DataFrame:
    """Report each service's burn rate against ``budget`` (failures per request) and when to page.

    Unlike a raw error count, the burn rate doesn't rise just because a sale increases traffic.
    """
    return compute_burn_rates(
        read_events(spark, data, ERRORS), read_requests(spark, data), budget
    )
