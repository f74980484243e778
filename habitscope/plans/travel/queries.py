"""Row-level and model queries over the travel tables. Each reads its inputs from `data_dir`.

Queries that persist data write to `output`, by default a new directory under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, cos, sin

from habitscope.functions import times
from habitscope.functions.columns import alias_columns
from habitscope.operators.aggregates import Stat, attach_stats
from habitscope.operators.cleaning import fill_missing
from habitscope.operators.combine import (
    ORIGIN,
    TEST,
    TRAIN,
    split_train_test,
    union_train_test,
)
from habitscope.operators.joins import anti_join
from habitscope.operators.ordering import last_per_key
from habitscope.operators.reshape import count_categories, one_hot, pivot_mean
from habitscope.plans.travel import timeline
from habitscope.plans.travel.feature_queries import propensity_features
from habitscope.plans.travel.features import (
    EVENT_TYPES,
    NO_EVENT_SENTINEL,
    PROFILE_COLUMNS,
)
from habitscope.plans.travel.timeline import TIME, TYPE, USER
from habitscope.plans.travel.travellers import LABEL, EXTERNAL_NON_FEATURE_COLUMNS
from habitscope.sources.reports import default_score_log_path
from habitscope.sources.tables import read_table
from habitscope.storage import materialize, new_shared_path

BIRTH_DECADES = ("00s", "60s", "70s", "80s", "90s")


def action_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action and order timeline with each event's gap, dwell and related deltas."""
    delta_columns = (
        "gap",
        "dwell",
        "gap_change",
        "dwell_change",
        "type_step",
        "before_last",
    )
    events = timeline.with_timeline_sequence_columns(
        _read_timeline(spark, data_dir), ("seq_no", *delta_columns)
    )
    return events.select(USER, "seq_no", TYPE, TIME, *delta_columns)


def action_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its calendar fields and a sine/cosine encoding of its time of day."""
    angle = times.hour_angle(col(TIME))
    cyclic_columns = {"tm_hour_sin": sin(angle), "tm_hour_cos": cos(angle)}
    return _read_timeline(spark, data_dir).withColumns(
        {**times.calendar_parts(col(TIME)), **cyclic_columns}
    )


def order_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intervals between each traveller's orders, ending at their last event."""
    orders = read_table(spark, data_dir, "order_history")
    return timeline.compute_order_intervals(_read_timeline(spark, data_dir), orders)


def last_actions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each traveller's last two events, with the time of day of the earlier one."""
    return timeline.get_last_events(_read_timeline(spark, data_dir))


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each traveller's latest order of each type (ordinary and premium)."""
    orders = read_table(spark, data_dir, "order_history").drop(ORIGIN)
    return last_per_key(orders, [USER, "order_type"], ["order_time", "orderid"])


def circular_mean_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the circular mean time of day and its concentration per traveller and booking step."""
    return timeline.compute_circular_mean_hours(
        read_table(spark, data_dir, "travel_actions")
    )


def action_sequence_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each traveller's event sequence string, its suffix and its booking pattern count."""
    return timeline.build_sequence_strings(_read_timeline(spark, data_dir))


def action_sequence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event sequence strings in bounded-size chunks, to support sequences of any length."""
    return timeline.build_sequence_chunks(_read_timeline(spark, data_dir))


def action_sequence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each traveller's sequence suffix and pattern count without building the full string."""
    return action_sequence_strings(spark, data_dir).drop("action_str")


def action_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each traveller's events, pivoted to one column per event type."""
    return count_categories(_read_timeline(spark, data_dir), [USER], TYPE, EVENT_TYPES)


def dwell_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each traveller's mean dwell by event type, filling nulls with `NO_EVENT_SENTINEL`."""
    events = timeline.with_timeline_sequence_columns(
        _read_timeline(spark, data_dir), ["dwell"]
    )
    return pivot_mean(
        events, [USER], TYPE, "dwell", EVENT_TYPES, fill=NO_EVENT_SENTINEL
    )


def order_day_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the number of actions its user took on the same date."""
    orders = read_table(spark, data_dir, "order_history").select(
        USER, "orderid", "order_time", times.to_date(col("order_time")).alias("date")
    )
    actions = read_table(spark, data_dir, "travel_actions")
    actions = actions.withColumn("date", times.to_date(col(TIME)))
    stats = [Stat("count", TYPE, "same_day_actions")]
    return attach_stats(orders, actions, [USER, "date"], stats, fill=0).drop("date")


def orphan_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comments whose order ID is null or has no match in the order history."""
    comments = read_table(spark, data_dir, "user_comments")
    return anti_join(
        comments, read_table(spark, data_dir, "order_history"), ["orderid"]
    )


def filled_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user profiles with missing attributes filled with -1."""
    return fill_missing(
        read_table(spark, data_dir, "user_profiles"), -1, PROFILE_COLUMNS
    )


def one_hot_profiles(
    spark: SparkSession, data_dir: str, values: Sequence[str] | None = BIRTH_DECADES
) -> DataFrame:
    """One-hot encode each profile's birth decade, inferring the categories if `values` is None."""
    return one_hot(read_table(spark, data_dir, "user_profiles"), "age", values)


def _read_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    actions = read_table(spark, data_dir, "travel_actions")
    return timeline.merge_timeline(
        actions, read_table(spark, data_dir, "order_history")
    )
