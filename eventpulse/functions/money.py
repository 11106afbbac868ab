"""Monetary helpers: integer cents for exact sums and comparisons, and display formatting."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventpulse.functions.columns import ColumnOrName, as_column


def is_finite(amount: ColumnOrName) -> Column:
    """Check that ``amount`` is neither NaN nor infinite. Return null for null input."""
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return F.abs(amount) < math.inf


def order_total(
    quantity: ColumnOrName = "quantity", price: ColumnOrName = "price"
) -> Column:
    """Return quantity times unit price without rounding, or null if either is null."""
    return as_column(quantity) * as_column(price)


def order_cents(
    quantity: ColumnOrName = "quantity", price: ColumnOrName = "price"
) -> Column:
    """Return the order total in integer cents, rounding the unit price half away from zero.

    Integer sums don't depend on the order of addition, which keeps ranks and thresholds stable.
    Missing or non-finite amounts count as 0. A 64-bit overflow fails the job, because dropping the
    order would produce incorrect aggregates.
    """
    unit_cents = (as_column(price) * 100 + F.signum(price) / 2).try_cast("bigint")
    overflow_message = F.format_string(
        "An order of %s at %s is beyond 64 bits of cents.", quantity, price
    )
    total_cents = F.coalesce(
        F.try_multiply(quantity, unit_cents), F.raise_error(overflow_message)
    )
    return F.when((as_column(quantity) != 0) & is_finite(price), total_cents).otherwise(
        0
    )


def format_money(amount: ColumnOrName) -> Column:
    """Format ``amount`` to the nearest cent (``$1,234.50``, ``$-0.75``); null if not finite."""
    return F.when(is_finite(amount), F.concat(F.lit("$"), F.format_number(amount, 2)))
