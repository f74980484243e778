"""Reshape DataFrames between wide and long formats.

Every pivot-style operator takes an optional list of values. Pass the training values when scoring
so that both DataFrames get the same schema.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    when,
)

from habitscope.functions.columns import array_literal, alias_columns
from habitscope.functions.flags import flag
from habitscope.operators.combine import union_by_name

MAX_COLUMN_VALUES = 10_000


def to_long(
    rows: DataFrame,
    id_cols: Sequence[str],
    values: Mapping[str, Column],
    name: str,
    value: str,
) -> DataFrame:
    """Unpivot to one row per input row and named expression, in a single scan.

    Unlike `DataFrame.unpivot`, this avoids per-column codegen, which matters with hundreds of
    columns.
    """
    exploded_df = rows.select(
        *id_cols, posexplode(array(*values.values())).alias(name, value)
    )
    return exploded_df.withColumn(name, get(array_literal(values, "string"), name))


def to_long_with_placeholders(
    rows: DataFrame,
    id_cols: Sequence[str],
    values: Mapping[str, Column],
    name: str,
    value: str,
) -> DataFrame:
    """Apply `to_long` and add a null placeholder row per name, so empty input still lists them."""
    names_df = create_names_df(rows.sparkSession, name, values)
    return union_by_name([to_long(rows, id_cols, values, name, value), names_df])


def create_names_df(
    spark: SparkSession, column: str, names: Iterable[str]
) -> DataFrame:
    """Create a single-column DataFrame with one row per name."""
    exploded_names = explode(array_literal(names, "string")).alias(column)
    return spark.range(1, numPartitions=1).select(exploded_names)


def collect_distinct_values(rows: DataFrame, column: str) -> list:
    """Collect the sorted, distinct, non-null values of a pivot column."""
    distinct_df = rows.select(column).filter(col(column).isNotNull()).distinct()
    value_rows = distinct_df.orderBy(column).limit(MAX_COLUMN_VALUES + 1).collect()
    if len(value_rows) > MAX_COLUMN_VALUES:
        raise ValueError(
            f"{column} has over {MAX_COLUMN_VALUES} values; list the ones to use"
        )
    return [value for (value,) in value_rows]


def one_hot(rows: DataFrame, column: str, values: Sequence | None = None) -> DataFrame:
    """Replace a column with one 0/1 column `<column>_<value>` per value. Null gives all zeros."""
    flags = {
        name: flag(condition)
        for name, condition in _category_conditions(rows, column, values).items()
    }
    return rows.select("*", *alias_columns(flags)).drop(column)


def count_categories(
    rows: DataFrame, keys: Sequence[str], column: str, values: Sequence | None = None
) -> DataFrame:
    """Pivot to one row per key, with the row count for each value in `<column>_<value>`."""
    counts = {
        name: count_if(condition)
        for name, condition in _category_conditions(rows, column, values).items()
    }
    return rows.groupBy(*keys).agg(*alias_columns(counts))


def pivot_mean(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    measure_col: str,
    values: Sequence | None = None,
    fill: float | None = None,
) -> DataFrame:
    """Pivot to one row per key, with the mean of `measure_col` per value in `<column>_<value>`.

    Null means are replaced with `fill`.
    """
    means = {
        name: coalesce(avg(when(condition, col(measure_col))), lit(fill))
        for name, condition in _category_conditions(rows, column, values).items()
    }
    return rows.groupBy(*keys).agg(*alias_columns(means))


def _category_conditions(
    rows: DataFrame, column: str, values: Sequence | None
) -> dict[str, Column]:
    values = collect_distinct_values(rows, column) if values is None else values
    return {f"{column}_{value}": col(column) == value for value in values}
