"""Batch the aggregates of many feature blocks into a few shared passes.

Spark does not merge separate `groupBy` calls on the same table, so building a wide table one column
at a time costs a scan and a shuffle per column. Instead, each feature block registers the
aggregates it needs and receives column references to the results. Each aggregation then runs once
for all blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from habitscope.functions.columns import alias_columns
from habitscope.operators.joins import left_join_all
from habitscope.session import compute_once, run_concurrently
from habitscope.storage import materialize


class FeatureSource(Protocol):
    """A table with one row per key, built only if a feature block uses it."""

    def is_used(self) -> bool: ...

    def build(self) -> DataFrame: ...


class SharedAggregation:
    """A single `groupBy` that computes all registered aggregates.

    `rows` is called with the names of the optional, expensive inputs those aggregates depend on,
    and returns the DataFrame to aggregate.
    """

    def __init__(
        self, name: str, key: str, rows: Callable[[list[str]], DataFrame]
    ) -> None:
        self._name = name
        self._key = key
        self._rows = rows
        self._aggregates: dict[str, Column] = {}
        self._is_shared = False
        self._stored = compute_once(lambda: materialize(self._aggregated()))
        self.needs: set[str] = set()

    def measure(self, aggregate: Column, *dependencies: str) -> Column:
        """Register an aggregate and return a reference to its output column."""
        name = f"_{self._name}_{len(self._aggregates)}"
        self._aggregates[name] = aggregate
        self.needs.update(dependencies)
        return col(name)

    def share(self, aggregate: Column, name: str) -> Callable[[], DataFrame]:
        """Register an aggregate and return a DataFrame factory for use by another source.

        The aggregation still runs only once.
        """
        column, self._is_shared = self.measure(aggregate), True
        return lambda: self._stored().select(self._key, column.alias(name))

    def is_used(self) -> bool:
        return bool(self._aggregates)

    def build(self) -> DataFrame:
        return self._stored() if self._is_shared else self._aggregated()

    def _aggregated(self) -> DataFrame:
        return (
            self._rows(sorted(self.needs))
            .groupBy(self._key)
            .agg(*alias_columns(self._aggregates))
        )


class SideTable:
    """A source that already has one row per key. `table` is called with the requested columns."""

    def __init__(self, key: str, table: Callable[[list[str]], DataFrame]) -> None:
        self._key = key
        self._table = table
        self._wanted: set[str] = set()

    def column(self, name: str) -> Column:
        """Mark a column as requested and return a reference to it."""
        self._wanted.add(name)
        return col(name)

    def is_used(self) -> bool:
        return bool(self._wanted)

    def build(self) -> DataFrame:
        requested_cols = sorted(self._wanted)
        return self._table(requested_cols).select(self._key, *requested_cols)


def merge_blocks(blocks: Iterable[Mapping[str, Column]]) -> dict[str, Column]:
    """Merge the columns of all blocks in order, raising `ValueError` on duplicate names."""
    columns: dict[str, Column] = {}
    for block in blocks:
        duplicates = sorted(columns.keys() & block.keys())
        if duplicates:
            raise ValueError(f"Two feature blocks define {duplicates}")
        columns.update(block)
    return columns


def build_feature_table(
    spark: SparkSession,
    key: str,
    sources: Sequence[FeatureSource],
    columns: Mapping[str, Column],
) -> DataFrame:
    """Build the used sources concurrently, join them on `key` and compute the feature columns.

    The first used source determines which keys appear in the output.
    """
    used_sources = [source for source in sources if source.is_used()]
    spine_df, *other_dfs = run_concurrently(
        spark, lambda source: source.build(), used_sources
    )
    return left_join_all(spine_df, other_dfs, [key]).select(
        key, *alias_columns(columns)
    )
