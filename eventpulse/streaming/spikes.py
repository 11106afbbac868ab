"""Error spike detection against each service's exponentially weighted moving average (EWMA).

The job uses two streams. The first counts errors per service and minute in the JVM, which handles
high volume and skew. The second reads those closed windows and keeps one EWMA baseline per service
as state, so Python processes only one row per service and minute.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventpulse.functions.clock import MINUTE, epoch_minute, time_bucket_start
from eventpulse.operators.windows import SlidingWindowSpec
from eventpulse.plans.metrics import ERROR_METRIC, Metric
from eventpulse.session import register_pickle_by_value
from eventpulse.sources.tables import Table, by_day
from eventpulse.sources.topics import ERRORS
from eventpulse.sources.warehouse import Warehouse
from eventpulse.streaming.runner import StreamRunner, run_available_now
from eventpulse.streaming.windows import start_metric

register_pickle_by_value(__name__)

SERVICE_ERROR_METRIC = Metric(
    Table(
        "service_error_minutes",
        {"service_name": "STRING", "window_start": "TIMESTAMP", "error_rows": "BIGINT"},
        by_day("window_start"),
    ),
    ERRORS,
    SlidingWindowSpec(length=MINUTE, slide=MINUTE, delay=ERROR_METRIC.windows.delay),
    lambda: [F.count("*").alias("error_rows")],
    keys=("service_name",),
    fields=("service_name",),
)
ERROR_BASELINES = Table(
    "service_error_levels",
    {
        "service_name": "STRING",
        "minute_start": "TIMESTAMP",
        "error_rows": "BIGINT",
        "expected": "DOUBLE",
        "is_spike": "BOOLEAN",
    },
    by_day("minute_start"),
)

# Negligible baselines are reported as 0. The tolerance keeps rounding error from breaking ties.
_NEGLIGIBLE_BASELINE = 1e-9
_TIE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SpikeRule:
    """Flags minutes with at least ``min_errors`` errors and over ``factor`` times the baseline.

    ``weight`` is the EWMA smoothing factor, applied every minute, including those with no errors.
    """

    weight: float = 0.1
    factor: float = 3.0
    min_errors: int = 5


def detect_spikes(minute_counts: DataFrame, rule: SpikeRule = SpikeRule()) -> DataFrame:
    """Compare a stream of finalized per-minute error counts with each service's prior baseline."""
    decay, weight = 1 - rule.weight, rule.weight

    def update_baseline(
        _key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        counts = pd.concat(pdf_iter).sort_values("minute")
        last_minute, baseline = (
            state.get if state.exists else (int(counts["minute"].iloc[0]) - 1, 0.0)
        )
        baselines = []
        for minute, error_count in zip(
            counts["minute"].tolist(), counts["error_rows"].tolist()
        ):
            baselines.append(baseline * decay ** (minute - last_minute - 1))
            last_minute = minute
            baseline = decay * baselines[-1] + weight * error_count
        state.update((last_minute, baseline))
        yield counts.assign(level=baselines)

    baselines = (
        minute_counts.select("service_name", "error_rows", epoch_minute("window_start"))
        .groupBy("service_name")
        .applyInPandasWithState(
            update_baseline,
            "service_name STRING, error_rows BIGINT, minute BIGINT, level DOUBLE",
            "minute BIGINT, level DOUBLE",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    error_rows = F.col("error_rows")
    expected = F.when(F.col("level") < _NEGLIGIBLE_BASELINE, 0.0).otherwise(
        F.col("level")
    )
    exceeds_threshold = error_rows - rule.factor * expected > _TIE_TOLERANCE
    return baselines.select(
        "service_name",
        time_bucket_start("minute", MINUTE).alias("minute_start"),
        error_rows,
        expected.alias("expected"),
        ((error_rows >= rule.min_errors) & exceeds_threshold).alias("is_spike"),
    )


def start_error_spikes(runner: StreamRunner, rule: SpikeRule = SpikeRule()) -> None:
    """Append each service's closed windows, with spike flags, to ``service_error_levels``."""
    start_metric(runner, SERVICE_ERROR_METRIC)
    runner.catch_up()
    warehouse = runner.warehouse
    minute_counts = warehouse.spark.readStream.table(
        warehouse.name_of(SERVICE_ERROR_METRIC.table)
    )
    runner.append(ERROR_BASELINES, detect_spikes(minute_counts, rule))


def error_spikes_stream(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream each service's errors per minute with its EWMA baseline, flagging spikes.

    Each service is compared with its own recent history, so one rule fits high and low error rates.
    """
    return run_available_now(start_error_spikes, spark, data, warehouse).read(
        ERROR_BASELINES
    )
