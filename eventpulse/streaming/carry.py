"""Table-backed state that persists across micro-batches.

Spark's state store keeps all state for a key in one task, and its partition count can't be changed.
A table has neither limitation, so streams with heavily skewed keys can store their state here and
process it with regular joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpulse.sources.tables import Partitioning, Table
from eventpulse.sources.warehouse import Warehouse


class BatchStateTable:
    """A table of per-batch state snapshots with the given ``name`` and ``columns``.

    Even and odd batches overwrite alternate partitions. The table therefore holds two versions,
    and a batch that is retried after a failure reads the same input state.
    """

    def __init__(self, name: str, columns: Mapping[str, str]) -> None:
        partitioning = Partitioning("parity", "INT", _batch_parity)
        self.table = Table(name, {**columns, "batch_no": "BIGINT"}, partitioning)

    def left_by(self, warehouse: Warehouse, batch_no: int) -> DataFrame:
        """Read the state saved by batch ``batch_no``; the state before the first batch is empty."""
        batch_filter = (F.col("parity") == batch_no % 2) & (
            F.col("batch_no") == batch_no
        )
        return warehouse.read(self.table, batch_filter).drop("batch_no")

    def last_batch_no(self, warehouse: Warehouse) -> int:
        """Return the latest batch number with saved state, or -1 if there is none."""
        return (
            warehouse.read(self.table)
            .agg(F.coalesce(F.max("batch_no"), F.lit(-1)))
            .first()[0]
        )

    def leave(self, warehouse: Warehouse, batch_no: int, state: DataFrame) -> None:
        """Save ``state`` as the full snapshot at the end of batch ``batch_no``."""
        snapshot = state.withColumn("batch_no", F.lit(batch_no).cast("bigint"))
        warehouse.replace_partitions(self.table, snapshot)


def _batch_parity() -> Column:
    return (F.col("batch_no") % 2).cast("int")
