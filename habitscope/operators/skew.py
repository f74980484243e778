"""Detect skewed (hot) groups that are too large for one task and split them into slices.

A bounded sample determines only how the work is partitioned; results never depend on it. Sampled
hot keys and boundaries are embedded in the query plan as literals, so slice assignment is
deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from habitscope.functions.columns import with_pushdown_barrier, null_to_zero
from habitscope.operators.ordering import SortOrder, SortKey, to_sort_keys
from habitscope.session import MIN_SLICE_ROWS, shuffle_partitions
from habitscope.storage import materialize

SLICE = "_slice"

# Slices are hashed to shuffle partitions, so several per partition help balance the load.
SLICES_PER_PARTITION = 4
# These two limit the sample size (about a million rows) and the rows collected to the driver.
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 32
# Applies even to small tables, so a trial run on a sample uses the same plan as the full run.
MIN_SLICES = 4
TINY_TABLE_ROWS = 500

_GROUP = "_group"
_BOUNDARY_COUNT = "_cuts_reached"
_BOUNDARY = "_cut"
_TIEBREAK = "_tiebreak"
_SAMPLE_SEED = 1
# Spark codegen starts a new method at each generator expression. A single method containing every
# step of a search over thousands of boundaries would be too large for the JVM to JIT-compile.
_STEPS_PER_METHOD = 3
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class SlicedGroups:
    """A DataFrame whose hot groups are split into contiguous, roughly task-sized ranges.

    `rows` has a `SLICE` column, which increases with `order` within a hot group and is 0 for all
    other groups. `is_hot` is a predicate matching the rows of hot groups.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[SortKey]
    is_hot: Column


class _SliceBoundary(NamedTuple):
    """A sampled row that starts a slice, stored as its group hash and its sort columns as JSON."""

    group: int
    json: str


def salt_count(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a column with the number of salt buckets per key, or None if no key is hot in `rows`.

    Keys that are not hot get 1. The expression also works on other DataFrames with the same key
    columns, even if their types differ.
    """
    sample_df = _sample_rows(rows.select(_group_hash(keys).alias(_GROUP)))
    if sample_df is None:
        return None
    hot_counts = dict(
        sample_df.groupBy(_GROUP)
        .count()
        .filter(col("count") >= SAMPLES_PER_SLICE)
        .collect()
    )
    if not hot_counts:
        return None
    typed_keys = [col(key).try_cast(rows.schema[key].dataType) for key in keys]
    # Rounding up to powers of two keeps the expression short, however many keys are hot.
    groups_by_salt_count: dict[int, list[int]] = {}
    for group, sample_count in hot_counts.items():
        groups_by_salt_count.setdefault(
            2 ** (sample_count // SAMPLES_PER_SLICE).bit_length(), []
        ).append(group)
    counts = [
        when(_is_in_groups(typed_keys, groups), n)
        for n, groups in sorted(groups_by_salt_count.items())
    ]
    return coalesce(*counts, lit(1))


def slice_hot_groups(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> SlicedGroups | None:
    """Split hot groups at sampled boundaries in their sort order. Return None if none is hot."""
    order = to_sort_keys(order)
    boundaries = _find_slice_boundaries(rows, keys, order)
    if len(set(boundaries)) < len(boundaries):
        # More rows share a sort key than fit in one slice. Break ties with materialized row IDs.
        rows = materialize(rows.withColumn(_TIEBREAK, monotonically_increasing_id()))
        order = [*order, SortKey(_TIEBREAK)]
        boundaries = _find_slice_boundaries(rows, keys, order)
    if not boundaries:
        return None

    is_hot = _is_in_groups(keys, {boundary.group for boundary in boundaries})
    schema = _select_sort_columns(rows, keys, order).schema
    search_df = rows.withColumns(
        {_GROUP: _group_hash(keys), _BOUNDARY_COUNT: when(is_hot, 0)}
    )
    counted_df = _count_preceding_boundaries(
        search_df, boundaries, schema, [SortKey(_GROUP), *order]
    )
    sliced_df = counted_df.select(
        *rows.columns, null_to_zero(_BOUNDARY_COUNT).alias(SLICE)
    )
    return SlicedGroups(sliced_df, keys, order, is_hot)


def _group_hash(keys: Sequence[str | Column]) -> Column:
    """Hash keys of any type to a bigint. Collisions only cause keys to share slice boundaries."""
    return xxhash64(*keys) if keys else lit(0).cast("bigint")


def _is_in_groups(
    keys: Sequence[str | Column], group_hashes: Collection[int]
) -> Column:
    return _group_hash(keys).isin(sorted(group_hashes))


def _sample_rows(rows: DataFrame) -> DataFrame | None:
    """Sample about `SAMPLES_PER_SLICE` rows per slice. Return None for a tiny table."""
    spark = rows.sparkSession
    row_count = rows.count()
    min_slice_rows = MIN_SLICE_ROWS.get(spark)
    if row_count <= min(TINY_TABLE_ROWS, min_slice_rows):
        return None
    num_slices = min(
        shuffle_partitions(spark) * SLICES_PER_PARTITION,
        row_count / min_slice_rows,
        MAX_SLICES,
    )
    sample_size = SAMPLES_PER_SLICE * max(num_slices, MIN_SLICES)
    return rows.sample(min(1.0, sample_size / row_count), seed=_SAMPLE_SEED)


def _select_sort_columns(
    rows: DataFrame, keys: Sequence[str], order: Sequence[SortKey]
) -> DataFrame:
    return rows.select(_group_hash(keys).alias(_GROUP), *(key.column for key in order))


def _find_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[SortKey]
) -> list[_SliceBoundary]:
    """Return every `SAMPLES_PER_SLICE`-th sampled row per group, sorted by hash and `order`."""
    sample_df = _sample_rows(_select_sort_columns(rows, keys, order))
    if sample_df is None:
        return []
    window = Window.partitionBy(_GROUP).orderBy(*(key.forwards() for key in order))
    ranked_df = sample_df.select(
        _GROUP,
        row_number().over(window).alias("rank"),
        to_json(struct(*sample_df.columns), _LOSSLESS_JSON_OPTIONS),
    )
    boundary_rows = ranked_df.filter(col("rank") % SAMPLES_PER_SLICE == 0).collect()
    return [_SliceBoundary(group, json) for group, _, json in sorted(boundary_rows)]


def _count_preceding_boundaries(
    rows: DataFrame,
    boundaries: Sequence[_SliceBoundary],
    schema: StructType,
    order: Sequence[SortKey],
) -> DataFrame:
    """Set `_BOUNDARY_COUNT` to the number of boundaries at or before each row.

    The column must start as 0 or null, and nulls are preserved. A binary search determines one bit
    of the count per step, most significant first. Each step is a projection, which Spark compiles,
    and embeds only the boundaries it can probe.
    """
    boundary = col(_BOUNDARY)
    next_bit = (boundary.isNotNull() & _is_at_or_before_row(boundary, order)).cast(
        "int"
    )
    next_count = col(_BOUNDARY_COUNT) * 2 + next_bit
    for bit in reversed(range(len(boundaries).bit_length())):
        candidates_json = ",".join(
            candidate.json for candidate in boundaries[2**bit - 1 :: 2 ** (bit + 1)]
        )
        candidates = from_json(
            lit(f"[{candidates_json}]"), ArrayType(schema), _LOSSLESS_JSON_OPTIONS
        )
        count_expr = (
            with_pushdown_barrier(next_count)
            if bit % _STEPS_PER_METHOD == 0
            else next_count
        )
        rows = rows.withColumn(_BOUNDARY, get(candidates, _BOUNDARY_COUNT)).withColumn(
            _BOUNDARY_COUNT, count_expr
        )
    return rows.drop(_BOUNDARY)


def _is_at_or_before_row(boundary: Column, order: Sequence[SortKey]) -> Column:
    result = lit(True)
    for key in reversed(order):
        bound = boundary[key.column]
        value = col(key.column)
        is_before = coalesce(
            bound > value if key.descending else bound < value, value.isNull()
        )
        result = when(bound.eqNullSafe(value), result).otherwise(is_before)
    return result
