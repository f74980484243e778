"""Exact and approximate quantiles for groups of any size.

Spark's `percentile` holds all distinct values of a group in one task's memory. This module instead
computes value counts, then uses a cumulative count, with hot groups sliced across tasks, to find
the two values on either side of each quantile position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from habitscope.functions.columns import alias_columns
from habitscope.operators.windows import (
    group_aggregate,
    running_aggregate,
    with_window_columns,
)
from habitscope.storage import materialize

QUARTILES = (0.25, 0.5, 0.75)


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct non-null value, with the ranks used by `quantile`."""
    non_null_df = df.filter(col(value_col).isNotNull())
    counts = materialize(
        non_null_df.groupBy(*keys, value_col).agg(count("*").alias("_copies"))
    )
    frequency = col("_copies")
    rank_exprs = {
        "_reached": running_aggregate(F.sum, frequency),
        "_size": group_aggregate(F.sum, frequency),
    }
    return with_window_columns(counts, keys, [value_col], rank_exprs)


def quantile(value: Column, probability: float) -> Column:
    """Build an aggregate for the linearly interpolated value at position p * (n - 1).

    Apply it to the output of `compute_value_ranks`.
    """
    position = (col("_size") - 1) * probability
    lower = F.min(when(col("_reached") > floor(position), value)).cast("double")
    upper = F.min(when(col("_reached") > ceil(position), value)).cast("double")
    fraction = F.min(when(value.isNotNull(), position - floor(position)))
    return lower + (upper - lower) * fraction


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact quantiles per group with non-null values, one column per named probability."""
    columns = {name: quantile(col(value_col), p) for name, p in probabilities.items()}
    return (
        compute_value_ranks(df, keys, value_col)
        .groupBy(*keys)
        .agg(*alias_columns(columns))
    )


def table_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Sequence[float],
    relative_error: float = 0.0,
) -> list[float | None]:
    """Compute quantiles of a whole column. Each is None if there are no non-null values.

    Results are exact unless `relative_error`, the allowed rank error as a fraction of the row
    count, is nonzero. The approximation uses a single pass with a mergeable sketch, not a sort.
    """
    if relative_error:
        estimates = df.approxQuantile(value_col, list(probabilities), relative_error)
        return estimates or [None] * len(probabilities)
    named_probabilities = {f"q{index}": p for index, p in enumerate(probabilities)}
    return list(group_quantiles(df, [], value_col, named_probabilities).first())
