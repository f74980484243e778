"""Aggregate by key and join the results back, for any number of statistics in one pass and join."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    posexplode,
    stddev_samp,
    var_samp,
    when,
)
from pyspark.sql.types import IntegralType

from habitscope.functions.columns import alias_columns, null_to_zero
from habitscope.functions.flags import bin_index, flag
from habitscope.functions.statistics import sample_skewness
from habitscope.operators.joins import lookup_join, equi_join
from habitscope.operators.quantiles import (
    QUARTILES,
    quantile,
    table_quantiles,
    compute_value_ranks,
)
from habitscope.operators.reshape import to_long_with_placeholders

AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "count": count,
    "nunique": count_distinct,
    "sum": F.sum,
    "mean": avg,
    "min": F.min,
    "max": F.max,
    "std": stddev_samp,
    "var": var_samp,
    "skew": sample_skewness,
}
ORDER_STATISTICS = ("median", "quantile")
COUNTS = ("count", "nunique")

# Relative tolerance for floating-point error in a mean, which depends on summation order.
MEAN_TOLERANCE = 1e-13


@dataclass(frozen=True, eq=False)
class Stat:
    """An aggregation over a column's non-null values, optionally filtered by `where`.

    `statistic` is a key of `AGGREGATES`, 'median', or 'quantile' at `probability`. The output
    column `name` defaults to `<value>_<keys>_<statistic>`.
    """

    statistic: str
    value: str
    name: str | None = None
    where: Column | None = None
    probability: float = 0.5

    def __post_init__(self) -> None:
        if self.statistic not in (*AGGREGATES, *ORDER_STATISTICS):
            raise ValueError(f"Unknown statistic {self.statistic!r}")
        if not 0 <= self.probability <= 1:
            raise ValueError(f"Probability {self.probability} is not between 0 and 1")
        if self.statistic != "quantile" and self.probability != 0.5:
            raise ValueError("Only a quantile takes a probability")

    def output(self, keys: Sequence[str]) -> str:
        return self.name or "_".join([self.value, *keys, self.statistic])

    def values(self) -> Column:
        return (
            col(self.value) if self.where is None else when(self.where, col(self.value))
        )

    @property
    def source(self) -> tuple[str, int]:
        """Key for the input column and filter. Statistics with the same key can share a sort."""
        return self.value, id(self.where)


def group_stats(
    facts_df: DataFrame, keys: Sequence[str], stats: Sequence[Stat]
) -> DataFrame:
    """Compute exact statistics, returning one row per key. Rows with a null key are excluded.

    If only medians and quantiles are requested, keys with no non-null values are omitted.
    """
    stats_by_name = {stat.output(keys): stat for stat in stats}
    if len(stats_by_name) < len(stats):
        raise ValueError("Two statistics have the same output name")
    facts_df = facts_df.filter(_keys_not_null(keys))

    sorted_sources = {
        stat.source for stat in stats if stat.statistic in ORDER_STATISTICS
    }
    rank_stats, agg_exprs = {}, {}
    for name, stat in stats_by_name.items():
        can_reuse_sort = stat.statistic == "nunique" and sorted_sources == {stat.source}
        if stat.statistic in ORDER_STATISTICS or can_reuse_sort:
            rank_stats[name] = stat
        else:
            agg_exprs[name] = AGGREGATES[stat.statistic](stat.values())
    if not agg_exprs:
        return _compute_rank_stats(facts_df, keys, rank_stats)

    stats_df = facts_df.groupBy(*keys).agg(*alias_columns(agg_exprs))
    if rank_stats:
        stats_df = equi_join(
            stats_df, _compute_rank_stats(facts_df, keys, rank_stats), keys
        )
    count_cols = [
        name for name, stat in stats_by_name.items() if stat.statistic in COUNTS
    ]
    return stats_df.select(*keys, *stats_by_name).fillna(0, subset=count_cols)


def with_group_stats(
    df: DataFrame, keys: Sequence[str], stats: Sequence[Stat]
) -> DataFrame:
    """Add group-level statistics to each row. Rows with a null key get null statistics.

    Counts and sums are 0 for groups with no non-null values.
    """
    _check_name_collisions(df, keys, stats)
    zero_fill_cols = [
        stat.output(keys) for stat in stats if stat.statistic in (*COUNTS, "sum")
    ]
    joined_df = lookup_join(df, group_stats(df, keys, stats), keys)
    return joined_df.withColumns(
        {
            name: when(_keys_not_null(keys), null_to_zero(name))
            for name in zero_fill_cols
        }
    )


def attach_stats(
    spine_df: DataFrame,
    facts_df: DataFrame,
    keys: Sequence[str],
    stats: Sequence[Stat],
    fill: float | None = None,
) -> DataFrame:
    """Aggregate `facts_df` by key and join the statistics onto `spine_df`.

    Undefined statistics and zero counts are replaced with `fill`, which defaults to null. Nulls in
    the existing columns of `spine_df` are preserved.
    """
    _check_name_collisions(spine_df, keys, stats)
    columns = {}
    for stat in stats:
        value = col(stat.output(keys))
        value_or_null = when(value != 0, value) if stat.statistic in COUNTS else value
        columns[stat.output(keys)] = coalesce(value_or_null, lit(fill))
    return lookup_join(spine_df, group_stats(facts_df, keys, stats), keys).withColumns(
        columns
    )


def summarize_measures(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Return one row per measure with its count, mean, sample stddev, min, max and exact quartiles."""
    value_exprs = {name: measure.cast("double") for name, measure in measures.items()}
    stats = [
        Stat("count", "value", "value_count"),
        Stat("mean", "value", "mean_value"),
        Stat("std", "value", "std_value"),
        Stat("min", "value", "min_value"),
        *(
            Stat("quantile", "value", f"q{p * 100:.0f}", probability=p)
            for p in QUARTILES
        ),
        Stat("max", "value", "max_value"),
    ]
    long_df = to_long_with_placeholders(df, [], value_exprs, "measure_name", "value")
    return group_stats(long_df, ["measure_name"], stats)


def flag_above_means(
    df: DataFrame, measures: Sequence[str], output_col: str
) -> DataFrame:
    """Flag rows where every measure is at or above its global mean. Nulls never qualify.

    The input is scanned twice, so pass a materialized DataFrame.
    """
    means = df.agg(*(avg(measure) for measure in measures)).first()
    conditions = []
    for measure, mean in zip(measures, means):
        threshold = lit(mean).cast("double")
        if not isinstance(df.schema[measure].dataType, IntegralType):
            threshold -= F.abs(threshold) * MEAN_TOLERANCE
        conditions.append(col(measure) >= threshold)
    return df.withColumn(output_col, flag(reduce(and_, conditions)))


def with_quartile_bins(
    df: DataFrame, value_col: str, output_col: str, rank_error: float = 0.0
) -> DataFrame:
    """Add the quartiles of `value_col` as `q1` to `q3`, and a bin index (0-3) for positive values.

    The input is scanned twice, so pass a materialized DataFrame.
    """
    quartiles = table_quantiles(df, value_col, QUARTILES, rank_error)
    edges = {
        f"q{index}": lit(edge).cast("double") for index, edge in enumerate(quartiles, 1)
    }
    return df.withColumns(
        {**edges, output_col: bin_index(col(value_col), list(edges.values()))}
    )


def _compute_rank_stats(
    facts_df: DataFrame, keys: Sequence[str], stats: Mapping[str, Stat]
) -> DataFrame:
    """Compute quantiles and distinct counts from a single sort of all source columns."""
    sources = {stat.source: stat.values() for stat in stats.values()}
    source_ids = {source: index for index, source in enumerate(sources)}
    long_df = facts_df.select(
        *keys, posexplode(array(*sources.values())).alias("_source", "_value")
    )

    def build_agg_expr(stat: Stat) -> Column:
        value = when(col("_source") == source_ids[stat.source], col("_value"))
        return (
            count(value)
            if stat.statistic == "nunique"
            else quantile(value, stat.probability)
        )

    ranks_df = compute_value_ranks(long_df, [*keys, "_source"], "_value")
    return ranks_df.groupBy(*keys).agg(
        *(build_agg_expr(stat).alias(name) for name, stat in stats.items())
    )


def _keys_not_null(keys: Sequence[str]) -> Column:
    return reduce(and_, (col(key).isNotNull() for key in keys))


def _check_name_collisions(
    df: DataFrame, keys: Sequence[str], stats: Sequence[Stat]
) -> None:
    collisions = sorted({stat.output(keys) for stat in stats} & set(df.columns))
    if collisions:
        raise ValueError(f"Statistics would repeat existing column names: {collisions}")
