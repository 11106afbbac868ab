"""Helpers for reading the most recent rows of a table without scanning its full history."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpulse.functions.clock import utc_date
from eventpulse.sources.tables import Table
from eventpulse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Timeline:
    """A DataFrame with a timestamp column ``time`` and an optional date partition column ``day``.

    If ``day`` is set, ``list_days`` returns the partition dates, newest first.
    """

    rows: DataFrame
    time: str
    day: str | None = None
    list_days: Callable[[], list[date]] = list

    @classmethod
    def of(cls, warehouse: Warehouse, table: Table) -> Timeline:
        """Create a timeline from a date-partitioned table."""
        partitioning = table.partitioning
        list_days = partial(warehouse.days, table)
        return cls(
            warehouse.scan(table), partitioning.time, partitioning.column, list_days
        )

    def since(self, start: Column) -> DataFrame:
        """Return rows at or after the literal ``start``, pruning partitions and row groups."""
        df = self.rows.filter(F.col(self.time) >= start)
        return (
            df.filter(F.col(self.day) >= utc_date(start)).drop(self.day)
            if self.day
            else df
        )

    def tails(self) -> Iterator[DataFrame]:
        """Yield the rows of the latest date partition, then of the latest two, and so on."""
        for start_date in self.list_days():
            yield self.rows.filter(F.col(self.day) >= start_date)

    def with_newest(self, count: int) -> DataFrame:
        """Return a small superset of the latest ``count`` rows.

        Only the timestamp column is read to find the cutoff.
        """
        for df in self.tails():
            times_df = (
                df.orderBy(F.desc(self.time))
                .limit(count)
                .select(F.unix_micros(self.time))
            )
            if len(latest_times := times_df.collect()) == count:
                return self.since(F.timestamp_micros(F.lit(min(latest_times)[0])))
        return self.rows.drop(self.day) if self.day else self.rows
