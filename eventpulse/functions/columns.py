"""Small general-purpose column helpers."""

from __future__ import annotations

import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Coerce a column or column name to a ``Column``, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*columns: ColumnOrName) -> Column:
    """Check that all ``columns`` are non-null. Unlike ``dropna``, allows predicate pushdown."""
    return reduce(operator.and_, map(F.isnotnull, columns))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def isin_null_safe(value: ColumnOrName, candidates: Collection) -> Column:
    """Check membership like ``isin``, except that None in ``candidates`` matches null."""
    column = as_column(value)
    is_member = column.isin(
        [candidate for candidate in candidates if candidate is not None]
    )
    return is_member | column.isNull() if None in candidates else is_member
