"""Skew-resistant window functions.

A plain `Window.partitionBy(key)` sends a whole group to one task. Here each hot group is split into
slices, and each slice is padded with context rows from the rest of its group: the adjacent rows on
either side, and partial aggregates of the preceding and following slices. A regular window over
(key, slice) then gives exact results, and the context rows are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc,
    col,
    collect_set,
    desc,
    explode,
    inline,
    lit,
    struct,
)

from habitscope.functions.columns import alias_columns, null_to_zero
from habitscope.operators.combine import union_by_name
from habitscope.operators.ordering import SortOrder, to_sort_keys
from habitscope.operators.skew import SLICE, SlicedGroups, slice_hot_groups

# Sort position within a slice's window: the slice's own rows in the middle, overlap rows next to
# them and partial aggregates outermost. Negative positions sort before the slice, positive after.
_ROW_POSITION = "_place"
_OWN, _NEIGHBOUR, _TOTAL = 0, 1, 2
_BEFORE, _AFTER = -1, 1


@dataclass(frozen=True)
class WindowOffset:
    """A lag or lead: the value of `column` at `offset` rows from the current row in its group."""

    column: str
    offset: int


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of `value` from the start of the group to the frame bound `end`.

    `combine` must also be able to merge its own partial results, as `F.sum`, `F.min` and `F.max` do.
    """

    combine: Callable[[Column], Column]
    value: Column
    end: int


WindowColumn = WindowOffset | WindowAggregate


def lag(column: str, offset: int = 1) -> WindowOffset:
    """Select the value `offset` rows before the current row; null at the start of the group."""
    return WindowOffset(column, -offset)


def lead(column: str, offset: int = 1) -> WindowOffset:
    """Select the value `offset` rows after the current row; null at the end of the group."""
    return WindowOffset(column, offset)


def preceding(agg_func: Callable[[Column], Column], value: Column) -> WindowAggregate:
    """Aggregate over the preceding rows of the group; null for its first row."""
    return WindowAggregate(agg_func, value, -1)


def running_aggregate(
    agg_func: Callable[[Column], Column], value: Column
) -> WindowAggregate:
    """Aggregate from the start of the group through the current row."""
    return WindowAggregate(agg_func, value, Window.currentRow)


def group_aggregate(
    agg_func: Callable[[Column], Column], value: Column
) -> WindowAggregate:
    """Aggregate over the whole group."""
    return WindowAggregate(agg_func, value, Window.unboundedFollowing)


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    columns: Mapping[str, WindowColumn],
) -> DataFrame:
    """Add window columns partitioned by `keys` and sorted by `order`, in one shuffle.

    Ties on `order` are broken arbitrarily. The input is read several times, so pass a scan or
    a materialized table.
    """
    conflicts = sorted(set(columns) & set(df.columns))
    if conflicts:
        raise ValueError(f"Window columns would replace existing columns: {conflicts}")
    aggs = {
        name: spec
        for name, spec in columns.items()
        if isinstance(spec, WindowAggregate)
    }
    agg_inputs = alias_columns({name: agg.value for name, agg in aggs.items()})

    sliced = slice_hot_groups(df.select("*", *agg_inputs), keys, order)
    if sliced is None:
        window = Window.partitionBy(*keys).orderBy(
            *(key.forwards() for key in to_sort_keys(order))
        )
        return df.select("*", *agg_inputs).select(
            *df.columns, *_build_window_expressions(columns, window)
        )

    padded_df = union_by_name(
        [
            sliced.rows.withColumn(_ROW_POSITION, lit(_OWN)),
            *_build_slice_context(sliced, columns),
        ]
    )
    window = Window.partitionBy(*keys, SLICE).orderBy(
        _ROW_POSITION, *(key.forwards() for key in sliced.order)
    )
    result_df = padded_df.select(
        *df.columns, *_build_window_expressions(columns, window), _ROW_POSITION
    )
    return result_df.filter(col(_ROW_POSITION) == _OWN).drop(_ROW_POSITION)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add a 0-based row number within each group, or across the whole table if `keys` is empty."""
    numbered_df = with_window_columns(
        df, keys, order, {output_col: preceding(F.sum, lit(1))}
    )
    return numbered_df.withColumn(output_col, null_to_zero(output_col))


def _build_window_expressions(
    columns: Mapping[str, WindowColumn], window: WindowSpec
) -> list[Column]:
    def build_expression(name: str, spec: WindowColumn) -> Column:
        if isinstance(spec, WindowOffset):
            return F.lead(spec.column, spec.offset).over(window)
        frame = window.rowsBetween(Window.unboundedPreceding, spec.end)
        return spec.combine(col(name)).over(frame)

    return [build_expression(name, spec).alias(name) for name, spec in columns.items()]


def _build_slice_context(
    sliced: SlicedGroups, columns: Mapping[str, WindowColumn]
) -> list[DataFrame]:
    """Build the context rows that each slice of a hot group needs from the other slices."""
    aggs = {
        name: spec
        for name, spec in columns.items()
        if isinstance(spec, WindowAggregate)
    }
    context_dfs = [_aggregate_other_slices(sliced, aggs)] if aggs else []
    for side in (_BEFORE, _AFTER):
        offset_specs = [
            s
            for s in columns.values()
            if isinstance(s, WindowOffset) and s.offset * side > 0
        ]
        if offset_specs:
            context_dfs.append(_get_overlap_rows(sliced, offset_specs, side))
    return context_dfs


def _aggregate_other_slices(
    sliced: SlicedGroups, aggs: Mapping[str, WindowAggregate]
) -> DataFrame:
    """Return two rows per slice, aggregating the group's preceding and following slices."""
    agg_exprs = {name: agg.combine(col(name)) for name, agg in aggs.items()}
    slice_aggs_df = (
        sliced.rows.filter(sliced.is_hot)
        .groupBy(*sliced.keys, SLICE)
        .agg(*alias_columns(agg_exprs))
    )

    def aggregate_side(side: int) -> Column:
        slice_order = asc(SLICE) if side == _BEFORE else desc(SLICE)
        window = Window.partitionBy(*sliced.keys).orderBy(slice_order)
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        values = {name: expr.over(frame) for name, expr in agg_exprs.items()}
        return struct(lit(side * _TOTAL).alias(_ROW_POSITION), *alias_columns(values))

    context_df = slice_aggs_df.withColumn(
        "_sides", array(aggregate_side(_BEFORE), aggregate_side(_AFTER))
    )
    return context_df.select(*sliced.keys, SLICE, inline("_sides"))


def _get_overlap_rows(
    sliced: SlicedGroups, offset_specs: Sequence[WindowOffset], side: int
) -> DataFrame:
    """Replicate the adjacent rows on one side into each slice, spanning short slices if needed."""
    max_offset = max(abs(spec.offset) for spec in offset_specs)
    order = to_sort_keys([SLICE, *sliced.order])
    sort_exprs = [
        key.backwards() if side == _BEFORE else key.forwards() for key in order
    ]
    required_cols = dict.fromkeys(
        [*sliced.keys, *(item.column for item in (*order, *offset_specs))]
    )

    row_number = F.row_number().over(
        Window.partitionBy(*sliced.keys, SLICE).orderBy(*sort_exprs[1:])
    )
    hot_df = sliced.rows.filter(sliced.is_hot).select(
        *required_cols, row_number.alias("_depth")
    )
    boundary_df = hot_df.filter(col("_depth") <= max_offset)

    overlap_window = (
        Window.partitionBy(*sliced.keys)
        .orderBy(*sort_exprs)
        .rowsBetween(-max_offset, -1)
    )
    target_slices = array_remove(collect_set(SLICE).over(overlap_window), col(SLICE))
    replicated_df = boundary_df.withColumn("_readers", target_slices).withColumn(
        SLICE, explode("_readers")
    )
    return replicated_df.select(
        *required_cols, lit(side * _NEIGHBOUR).alias(_ROW_POSITION)
    )
