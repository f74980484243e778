"""Creator and video statistics, computed from parsed events or `select_view_metrics` output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    isnotnull,
    lit,
    try_divide,
)

from habitscope.functions.columns import alias_columns
from habitscope.functions.times import SECONDS_PER_DAY
from habitscope.operators.aggregates import flag_above_means, with_quartile_bins
from habitscope.plans.retention.events import USER
from habitscope.storage import materialize

# 2**14 registers give a standard error of about 0.8%; low cardinalities are almost exact.
SKETCH_BITS = 14
QUARTILE_RANK_ERROR = 0.001


def select_view_metrics(events_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each event's user ID, `extra_cols`, played flag and additive metrics."""
    return events_df.select(
        USER, *extra_cols, "played", *alias_columns(_additive_metrics())
    )


def creator_popularity(events_df: DataFrame) -> DataFrame:
    """Count videos, viewers and events per creator, and flag those at least average on all three."""
    measures = {
        "video_count_creator": count_distinct("vid"),
        "creator_fans_num": count_distinct(USER),
        "creator_play_times": F.sum("events"),
    }
    creators_df = (
        _drop_null_creators(_with_additive_metrics(events_df))
        .groupBy("creator")
        .agg(*alias_columns(measures))
    )
    return flag_above_means(
        materialize(creators_df), list(measures), "whether_hot_creator"
    )


def estimate_creator_reach(
    events_df: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Count events per creator, and estimate distinct viewers and videos with HyperLogLog.

    Tasks shuffle one small sketch per creator instead of every distinct pair.
    """

    def estimate_distinct_count(column: str) -> Column:
        sketch = hll_sketch_agg(column, sketch_bits)
        # The self-union forces a register-only estimate, which is independent of row order.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    measures = {
        "creator_play_times": count("*"),
        "approx_fans": estimate_distinct_count(USER),
        "approx_videos": estimate_distinct_count("vid"),
    }
    return (
        _drop_null_creators(events_df).groupBy("creator").agg(*alias_columns(measures))
    )


def compute_video_stats(
    events_df: DataFrame,
    popularity: bool = True,
    age: bool = True,
    rank_error: float = 0.0,
) -> DataFrame:
    """Compute per-video statistics in a single aggregation.

    `popularity` adds event count, viewer count and mean completion, and flags videos that are at
    least average on all three. `age` adds mean age at view time, its quartiles across videos and
    the video's quartile bin. The quartiles are exact when `rank_error` is 0.
    """
    # Integer-valued sums do not depend on summation order, so rounding cannot break ties between videos.
    popularity_measures = {
        "video_play_counts": F.sum("events"),
        "video_play_people_nums": count_distinct(USER),
        "one_video_play_per": try_divide(F.sum("thousandths"), F.sum("completions"))
        / 1000,
    }
    age_measures = {
        "mean_age_days": try_divide(F.sum("seconds"), F.sum("ages")) / SECONDS_PER_DAY
    }
    measures = {
        **(popularity_measures if popularity else {}),
        **(age_measures if age else {}),
    }

    videos_df = materialize(
        _with_additive_metrics(events_df).groupBy("vid").agg(*alias_columns(measures))
    )
    if popularity:
        videos_df = flag_above_means(
            videos_df, list(popularity_measures), "whether_hot_video"
        )
    if age:
        videos_df = with_quartile_bins(
            videos_df, "mean_age_days", "age_bin", rank_error
        )
    return videos_df


def _drop_null_creators(events_df: DataFrame) -> DataFrame:
    return events_df.filter(col("creator").isNotNull())


def _additive_metrics() -> dict[str, Column]:
    """Return the per-event metrics that are summed to compute the statistics."""
    return {
        "events": lit(1),
        "completions": isnotnull("completion_thousandths").cast("int"),
        "thousandths": col("completion_thousandths"),
        "ages": isnotnull("age_seconds").cast("int"),
        "seconds": col("age_seconds").cast("double"),
    }


def _with_additive_metrics(df: DataFrame) -> DataFrame:
    return df if "events" in df.columns else df.withColumns(_additive_metrics())
