"""A table-backed buffer that holds rows until every topic's watermark reaches their due time.

Spark checkpoints only the minimum of a query's watermarks, at millisecond precision. After a
restart, its watermark would stall until every topic received new data. This module persists each
topic's maximum event time instead.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from eventpulse.functions.clock import DAY, to_micros
from eventpulse.sources.tables import Partitioning, Table
from eventpulse.sources.warehouse import Warehouse
from eventpulse.streaming.carry import BatchStateTable

# A topic's watermark before its first event, in epoch microseconds.
_INITIAL_WATERMARK = to_micros(datetime.min) - to_micros(400 * DAY)


class WatermarkBuffer:
    """Buffers rows with ``columns`` until the watermark reaches their ``due`` (epoch microseconds).

    ``delays`` maps each topic's event-time column to its watermark delay. Each batch writes its
    pending rows once, to its own ``part`` partition, and a partition number is reused once all its
    rows have expired. Partition metadata is versioned by batch, so a replayed batch reads the same
    input.
    """

    def __init__(
        self, name: str, columns: Mapping[str, str], delays: Mapping[str, timedelta]
    ):
        partitioning = Partitioning("part", "INT", partial(F.col, "part_no"))
        self.table = Table(
            name, {**columns, "due": "BIGINT", "part_no": "INT"}, partitioning
        )
        self.delays = delays
        bounds = dict.fromkeys(["first_due", "last_due", *delays], "BIGINT")
        self.parts = BatchStateTable(f"{name}_parts", {"part_no": "INT", **bounds})

    def turn(
        self, warehouse: Warehouse, batch_no: int, batch_df: DataFrame
    ) -> BufferBatch:
        """Begin a batch, advancing the watermark from the event times in ``batch_df``."""
        parts = self.parts.left_by(warehouse, batch_no - 1).collect()
        batch_max_times = batch_df.agg(
            *(
                F.unix_micros(F.max(time_col)).alias(time_col)
                for time_col in self.delays
            )
        )
        previous_max_times = self._newest(parts)
        max_times = self._newest([*parts, batch_max_times.first()])
        previous_watermark = self._passed(previous_max_times)
        watermark = self._passed(max_times)
        return BufferBatch(
            self, warehouse, batch_no, parts, max_times, previous_watermark, watermark
        )

    def _newest(self, rows: list[Row]) -> dict[str, int]:
        return {
            time_col: max(
                [
                    _INITIAL_WATERMARK,
                    *(row[time_col] for row in rows if row[time_col] is not None),
                ]
            )
            for time_col in self.delays
        }

    def _passed(self, max_times: Mapping[str, int]) -> int:
        return min(
            max_times[time_col] - to_micros(delay)
            for time_col, delay in self.delays.items()
        )


@dataclass(frozen=True)
class BufferBatch:
    """One batch's view of a buffer. The batch advances the watermark from ``before`` to ``now``."""

    room: WatermarkBuffer
    warehouse: Warehouse
    batch_no: int
    parts: list[Row]
    newest: Mapping[str, int]
    before: int
    now: int

    def falls_due(self, due: Column | None = None) -> Column:
        """Check if the watermark reaches ``due`` in this batch. New rows due earlier are late."""
        return (F.col("due") if due is None else due).between(self.before + 1, self.now)

    def waiting(self, until: int | None = None) -> DataFrame:
        """Read earlier batches' pending rows, optionally pruning to partitions due by ``until``."""
        table = self.room.table
        part_nos = [
            part.part_no
            for part in self.parts
            if until is None or part.first_due <= until
        ]
        buffered = self.warehouse.read(table, table.partitioning.is_in(part_nos))
        return buffered.filter(F.col("due") > self.before).drop("part_no")

    def leave(self, df: DataFrame) -> None:
        """Commit the batch, adding the rows of ``df`` that are not yet due to the buffer.

        A topic's latest event is never due, so a partition always remains to record its event time.
        """
        table = self.room.table
        parts = self.room.parts
        warehouse = self.warehouse
        free_part_no = min(
            set(range(len(self.parts) + 1)) - {part.part_no for part in self.parts}
        )
        pending = df.filter(F.col("due") > self.now).withColumn(
            "part_no", F.lit(free_part_no)
        )
        warehouse.replace_partitions(table, pending)
        new_part = pending.groupBy("part_no").agg(
            F.min("due").alias("first_due"),
            F.max("due").alias("last_due"),
            *(
                F.lit(max_time).cast("bigint").alias(time_col)
                for time_col, max_time in self.newest.items()
            ),
        )
        active_parts = parts.left_by(warehouse, self.batch_no - 1).filter(
            F.col("last_due") > self.now
        )
        parts.leave(warehouse, self.batch_no, active_parts.unionByName(new_part))
