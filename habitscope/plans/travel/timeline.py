"""Build a timeline of each traveller's actions and orders, and derive row-level views from it."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from habitscope.functions import times
from habitscope.functions.columns import alias_columns
from habitscope.functions.statistics import circular_mean
from habitscope.operators.combine import union_by_name, union_distinct
from habitscope.operators.ordering import tail_per_key
from habitscope.operators.sequences import (
    summarize_text_chunks,
    concat_text_chunks,
    with_gaps,
    with_sequence_columns,
)
from habitscope.storage import materialize

USER = "userid"
TYPE = "action_type"
TIME = "action_time"

# Actions use event types 1 to 9. An order's event type is its order type plus this offset.
ORDER_TYPE_OFFSET = 10
# Event types of the first three booking steps.
BOOKING_STEPS = (5, 6, 7)


def merge_timeline(actions: DataFrame, orders: DataFrame) -> DataFrame:
    """Union actions and orders into (userid, action_type, action_time) rows. Supports streaming."""
    order_events = orders.select(
        USER,
        (col("order_type") + ORDER_TYPE_OFFSET).alias(TYPE),
        col("order_time").alias(TIME),
    )
    return union_by_name([actions.select(USER, TYPE, TIME), order_events])


def with_timeline_sequence_columns(
    timeline: DataFrame, columns: Collection[str]
) -> DataFrame:
    """Add the requested columns from `with_sequence_columns`, such as gap and dwell."""
    return with_sequence_columns(timeline, [USER], TIME, TYPE, columns)


def get_last_event_times(timeline: DataFrame) -> DataFrame:
    """Return each user's latest event time as `last_time`."""
    return timeline.groupBy(USER).agg(F.max(TIME).alias("last_time"))


def compute_order_intervals(timeline: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the gaps between each user's distinct order times, ending at their last event."""
    time_points = union_distinct(
        [
            orders.select(USER, col("order_time").alias("point_time")),
            get_last_event_times(timeline).withColumnRenamed("last_time", "point_time"),
        ]
    )
    return with_gaps(materialize(time_points), [USER], "point_time", {"gap": lit(True)})


def get_last_events(timeline: DataFrame, count: int = 2) -> DataFrame:
    """Return each user's last `count` events, with the time of day of the earliest of them."""
    last_events = tail_per_key(timeline, [USER], [TIME, TYPE], count)
    start_parts = times.calendar_parts(F.min(TIME).over(Window.partitionBy(USER)))
    time_columns = {
        f"tail_{part}": start_parts[part] for part in ("hour", "minute", "second")
    }
    return last_events.select(
        USER, "from_end", TYPE, TIME, *alias_columns(time_columns)
    )


def compute_circular_mean_hours(
    actions: DataFrame, types: Sequence[int] = BOOKING_STEPS
) -> DataFrame:
    """Compute the mean time of day per user and type, as an angle to handle midnight wraparound."""
    filtered_actions = actions.filter(col(TYPE).isin(*types))
    return filtered_actions.groupBy(USER, TYPE).agg(
        *alias_columns(circular_mean(times.hour_angle(col(TIME))))
    )


def build_sequence_chunks(timeline: DataFrame) -> DataFrame:
    """Concatenate each user's event types into bounded-size `text` chunks with sort key `piece`."""
    return concat_text_chunks(timeline, [USER], [TIME, TYPE], col(TYPE).cast("string"))


def build_sequence_strings(
    timeline: DataFrame, suffix_length: int = 8, pattern: str = "5678"
) -> DataFrame:
    """Return each user's event types as one string, with its suffix and `pattern` match count."""
    summary = summarize_text_chunks(
        build_sequence_chunks(timeline), [USER], suffix_length, pattern
    )
    return summary.toDF(
        USER, "action_str", f"last_{suffix_length}_str", "pattern_count"
    )
