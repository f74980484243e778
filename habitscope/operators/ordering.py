"""Sort orders, and operators that select the first or last rows of a DataFrame or group.

Nulls sort last in both ascending and descending order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    desc_nulls_first,
    desc_nulls_last,
    isnull,
    struct,
)


@dataclass(frozen=True)
class SortKey:
    """A sort column and its direction."""

    column: str
    descending: bool = False

    def forwards(self) -> Column:
        return (desc_nulls_last if self.descending else asc_nulls_last)(self.column)

    def backwards(self) -> Column:
        return (asc_nulls_first if self.descending else desc_nulls_first)(self.column)


# A bare column name sorts ascending.
SortOrder = Sequence[str | SortKey]


def descending(column: str) -> SortKey:
    return SortKey(column, descending=True)


def to_sort_keys(order: SortOrder) -> list[SortKey]:
    return [SortKey(key) if isinstance(key, str) else key for key in order]


def sort_rows(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort a DataFrame globally for output."""
    return df.orderBy(*(key.forwards() for key in to_sort_keys(order)))


def head(
    df: DataFrame, order: SortOrder, n: int, position_col: str = "row_no"
) -> DataFrame:
    """Return the first `n` rows, numbered from 0. Each task keeps only its local top `n`."""
    row_number = F.row_number().over(
        Window.orderBy(*(key.forwards() for key in to_sort_keys(order)))
    )
    top_df = sort_rows(df, order).limit(n)
    return top_df.select((row_number - 1).cast("bigint").alias(position_col), "*")


def tail_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    n: int,
    position_col: str = "from_end",
) -> DataFrame:
    """Return the last `n` rows of each group, numbered from 1 starting at the last row.

    Spark also applies the limit before the shuffle, so a hot key shuffles few rows per task.
    """
    window = Window.partitionBy(*keys).orderBy(
        *(key.backwards() for key in to_sort_keys(order))
    )
    return df.withColumn(position_col, F.row_number().over(window)).filter(
        col(position_col) <= n
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row of each group. The remaining columns break ties, in schema order."""
    return _select_row_per_key(df, keys, order, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row of each group. The remaining columns break ties, in schema order."""
    return _select_row_per_key(df, keys, order, F.max)


def nulls_last_struct(columns: Sequence[str]) -> Column:
    """Build a struct of the columns that `min` and `max` compare in nulls-last order."""
    return struct(*(field for name in columns for field in (isnull(name), col(name))))


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    selected_df = df.groupBy(*keys).agg(
        agg_func(nulls_last_struct([*order, *other_cols])).alias("_row")
    )
    return selected_df.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )
