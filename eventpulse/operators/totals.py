"""Aggregates that can be computed by merging partial results."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, WindowSpec

from eventpulse.functions.columns import ColumnOrName, as_column

# Output names mapped to (aggregate function, input). The function must give the same result when
# applied to its own partial results, as F.sum, F.min and F.max do.
AggregateSpecs = Mapping[str, tuple[Callable[[ColumnOrName], Column], ColumnOrName]]


def aggregate_inputs(agg_specs: AggregateSpecs) -> dict[str, Column]:
    """Map each output name to its input column, so a single row acts as a partial result."""
    return {name: as_column(input_col) for name, (_, input_col) in agg_specs.items()}


def merge_aggregates(agg_specs: AggregateSpecs) -> list[Column]:
    """Return aggregate expressions that merge partial results."""
    return [agg_func(name).alias(name) for name, (agg_func, _) in agg_specs.items()]


def merge_aggregates_over(
    agg_specs: AggregateSpecs, window: WindowSpec
) -> dict[str, Column]:
    """Return window expressions that merge partial results."""
    return {
        name: agg_func(name).over(window) for name, (agg_func, _) in agg_specs.items()
    }
