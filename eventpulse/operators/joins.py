"""Joins and unions shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key, using null-safe equality.

    Adaptive execution can split a hot key of ``df`` across tasks only if both sides come directly
    from a shuffle and no later step relies on the join's partitioning. A null-safe condition
    ensures both, since it partitions on expressions that no aggregation shares. There is no
    broadcast hint, so Spark broadcasts ``lookup_df`` only if it is below the broadcast threshold.
    """
    lookup_keys = {key: f"_fact_{key}" for key in keys}
    condition = [
        F.equal_null(key, lookup_key) for key, lookup_key in lookup_keys.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(lookup_keys), condition, how).drop(
        *lookup_keys.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_single_rows(single_row_dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine single-row DataFrames with disjoint column names into one row."""
    unioned_df = union_all(single_row_dfs)
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))
