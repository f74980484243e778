"""Data profiling and cleaning for raw tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    struct,
    when,
)

from habitscope.functions.columns import null_to_zero
from habitscope.functions.numbers import parse_decimal, parse_flag, parse_integer
from habitscope.functions.text import missing_to_null
from habitscope.operators.combine import union_by_name
from habitscope.operators.joins import lookup_join
from habitscope.operators.ordering import nulls_last_struct
from habitscope.operators.reshape import create_names_df, to_long


def normalize_missing(
    df: DataFrame, marker_is_value: Collection[str] = ()
) -> DataFrame:
    """Replace empty strings and the missing-value marker with null.

    Columns listed in `marker_is_value` keep the marker as a valid value.
    """

    def normalize_column(name: str) -> Column:
        column = col(name)
        return (
            when(column != "", column)
            if name in marker_is_value
            else missing_to_null(column)
        )

    return df.withColumns(
        {name: normalize_column(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def cast_numeric_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to numeric types. Unparseable strings and overflowing values become null."""
    source_types = dict(df.dtypes)

    def cast_column(name: str, dtype: str) -> Column:
        column = col(name)
        if source_types[name] != "string":
            return column.try_cast(dtype)
        if dtype in ("float", "double"):
            return parse_decimal(column).cast(dtype)
        return (
            parse_flag(column) if dtype == "smallint" else parse_integer(column, dtype)
        )

    return df.withColumns(
        {name: cast_column(name, dtype) for name, dtype in target_types.items()}
    )


def fill_missing(
    df: DataFrame, value: float | str, columns: Collection[str] | None = None
) -> DataFrame:
    """Fill nulls with a constant cast to each column's type, e.g. -1 becomes '-1' for strings."""
    return df.withColumns(
        {
            name: coalesce(name, lit(value).cast(df.schema[name].dataType))
            for name in columns or df.columns
        }
    )


def replace_with_group_mode(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Replace a column that should be constant per key with its mode for that key.

    Null counts as a value. Ties resolve to the smallest value, with nulls last.
    """
    counts = df.groupBy(*keys, column).agg((-count("*")).alias("_rarity"))
    mode = when(count("*") > 1, F.min(nulls_last_struct(["_rarity", column])))
    # Include only keys with conflicting values, which keeps the lookup table much smaller.
    modes = (
        counts.groupBy(*keys).agg(mode.alias("_mode")).filter(col("_mode").isNotNull())
    )
    lookup_df = modes.select(*keys, struct(f"_mode.{column}").alias("_mode"))
    replacement = when(isnull("_mode"), col(column)).otherwise(col(f"_mode.{column}"))
    return (
        lookup_join(df, lookup_df, keys).withColumn(column, replacement).drop("_mode")
    )


def profile_columns(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute row, null, distinct and character counts and a constant flag per group and column.

    Characters are only counted for string columns. A column is constant if it is entirely null, or
    has a single distinct value and no nulls.
    """
    string_exprs = {
        name: col(name).cast("string") for name in df.columns if name not in by
    }
    long_df = to_long(df, by, string_exprs, "column_name", "text")
    counts = long_df.groupBy(*long_df.columns).count()
    if not by:
        counts = union_by_name(
            [counts, create_names_df(df.sparkSession, "column_name", string_exprs)]
        )
    is_string = col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    return counts.groupBy(*by, "column_name").agg(
        null_to_zero(F.sum("count")).alias("row_count"),
        null_to_zero(F.sum(when(isnull("text"), col("count")))).alias("missing_count"),
        count("text").alias("distinct_count"),
        when(is_string, null_to_zero(F.sum(length("text") * col("count")))).alias(
            "char_count"
        ),
        (count("count") <= 1).alias("is_constant"),
    )


def drop_constant_columns(df: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Drop columns that are entirely null or have the same value in every row.

    If no `profile_columns` result is given, they are detected from each column's min and max,
    which avoids shuffling the values.
    """
    if profile is not None:
        return df.drop(
            *(row.column_name for row in profile.filter("is_constant").collect())
        )

    def is_constant(name: str) -> Column:
        has_single_value = (count(name) == count("*")) & (F.min(name) == F.max(name))
        return (count(name) == 0) | has_single_value

    constant_flags = df.agg(*(is_constant(name) for name in df.columns)).first()
    return df.drop(
        *(name for name, constant in zip(df.columns, constant_flags) if constant)
    )
