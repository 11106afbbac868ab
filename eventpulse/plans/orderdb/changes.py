"""Constants and column expressions for the order database and its CDC feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CDC operation codes.
CREATE = "c"
UPDATE = "u"
DELETE = "d"
SNAPSHOT_READ = "r"

# Valid order statuses.
DELIVERED = "DELIVERED"
CANCELLED = "CANCELLED"
ORDER_STATUSES = ("CREATED", "PROCESSING", "SHIPPED", DELIVERED, CANCELLED)
# Status that reports use for deleted orders.
DELETED = "DELETED"


def state_after() -> Column:
    """Return the order's after-image for a change, or null for a delete."""
    return F.when(F.col("op") != DELETE, F.col("row_after"))


def status_after() -> Column:
    """Return the order's status after a change, or ``DELETED`` for a delete."""
    return F.when(F.col("op") == DELETE, DELETED).otherwise(F.col("row_after.status"))
