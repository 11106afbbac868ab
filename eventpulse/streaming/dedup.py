"""Streaming deduplication of click events before they are stored."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.clock import (
    EPOCH,
    MILLISECOND,
    format_duration,
    timestamp_literal,
)
from eventpulse.functions.columns import all_not_null
from eventpulse.plans.metrics import ACTIVE_USER_METRIC
from eventpulse.session import register_pickle_by_value
from eventpulse.sources.tables import Table, by_day
from eventpulse.sources.topics import CLICKS
from eventpulse.sources.warehouse import Warehouse
from eventpulse.streaming.runner import StateSize, StreamRunner, run_available_now

register_pickle_by_value(__name__)

UNIQUE_CLICKS = Table("clicks_unique", CLICKS.event_columns, by_day("click_ts"))


def unique_clicks(
    clicks: DataFrame, watermark_delay: timedelta = ACTIVE_USER_METRIC.windows.delay
) -> DataFrame:
    """Deduplicate clicks on all event columns.

    Producers reuse IDs after a restart, so the ID alone is not a unique key. Clicks with a null ID
    or timestamp can't be matched and are dropped. Clicks that arrive more than ``watermark_delay``
    behind the latest click are also dropped, which bounds the state size.
    """
    valid_clicks = clicks.filter(all_not_null("click_id", "click_ts")).select(
        *CLICKS.event_columns
    )
    # Spark also drops rows exactly at the watermark, so add 1 ms (its resolution) to the delay. The
    # watermark starts at the epoch, so clamp event times to just after it; otherwise clicks from an
    # unset clock would count as late before any other click has arrived.
    return (
        valid_clicks.mapInArrow(_drop_local_duplicates, valid_clicks.schema)
        .withColumn(
            "judged_at", F.greatest("click_ts", timestamp_literal(EPOCH + MILLISECOND))
        )
        .withWatermark("judged_at", format_duration(watermark_delay + MILLISECOND))
        .dropDuplicates()
        .drop("judged_at")
    )


def _drop_local_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle.

    Streaming deduplication has no map-side step, so a producer stuck in a retry loop would
    otherwise overload the single task that handles its click.
    """
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.to_batches()


def start_unique_clicks(runner: StreamRunner) -> None:
    """Append deduplicated clicks to ``clicks_unique``."""
    runner.append(
        UNIQUE_CLICKS,
        unique_clicks(runner.events(CLICKS, UNIQUE_CLICKS)),
        StateSize.LARGE,
    )


def clicks_dedup_stream(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the click topic into a table, dropping duplicates that would inflate traffic."""
    return run_available_now(start_unique_clicks, spark, data, warehouse).read(
        UNIQUE_CLICKS
    )
