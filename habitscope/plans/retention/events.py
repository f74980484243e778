"""Parse and clean the raw video log, and extract user labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from habitscope.functions import times
from habitscope.functions.columns import with_pushdown_barrier, alias_columns
from habitscope.functions.numbers import ratio_in_thousandths
from habitscope.functions.text import MISSING_MARKER
from habitscope.operators.cleaning import (
    cast_numeric_columns,
    normalize_missing,
    replace_with_group_mode,
)
from habitscope.operators.encoding import CategoryDictionary
from habitscope.operators.ordering import nulls_last_struct
from habitscope.sources.tables import read_table

USER = "uid"
LABEL = "whether_to_keep"
TIME = "timestamp_of_behavior"
PLAY_TIME = "video_playback_time"

BEHAVIOURS = ("show", "click", "like", "comment", "forward")
CATEGORY_COLUMNS = (
    "gender",
    "age",
    "education",
    "installation_channel",
    "classification",
    "recommended_type",
)
NUMBER_TYPES = {
    LABEL: "smallint",
    "video_duration": "int",
    PLAY_TIME: "double",
    **{f"is_{behaviour}": "smallint" for behaviour in BEHAVIOURS},
}
# A user's first event has the earliest timestamp; the other columns are tie-breakers.
FIRST_EVENT_ORDER = (TIME, "age", "education", LABEL)


def parse_log_fields(log_df: DataFrame) -> DataFrame:
    """Cast the log's numeric columns and normalize missing values to null.

    Adds a null label column if the log has none, as with scoring data.
    """
    if LABEL not in log_df.columns:
        log_df = log_df.withColumn(LABEL, lit(None).cast("string"))
    # In `is_show` only, the missing-value marker means that the video was not shown.
    log_df = log_df.replace(MISSING_MARKER, "0", "is_show")
    return normalize_missing(cast_numeric_columns(log_df, NUMBER_TYPES))


def with_derived_fields(parsed_df: DataFrame) -> DataFrame:
    """Add commonly used derived columns to the output of `parse_log_fields`.

    - action_time: event time in epoch seconds.
    - played: see `is_played`.
    - completion_thousandths, completion: play time over duration, to three decimals, uncapped.
    - age_seconds: time between the video's upload and the event.
    """
    action_time = times.whole_seconds(col(TIME))
    derived_cols = {
        "action_time": action_time,
        "played": is_played(),
        "completion_thousandths": ratio_in_thousandths(
            col(PLAY_TIME), col("video_duration")
        ),
        "age_seconds": times.elapsed_seconds(col("upload_time"), action_time),
    }
    events_df = parsed_df.withColumns(derived_cols)
    return events_df.withColumn("completion", col("completion_thousandths") / 1000)


def parse_events(log_df: DataFrame) -> DataFrame:
    """Parse a raw log into typed events with derived fields. Supports streaming DataFrames."""
    return with_derived_fields(parse_log_fields(log_df))


def read_events(
    spark: SparkSession, data_dir: str, table: str = "video_log"
) -> DataFrame:
    """Read a log table from `data_dir` and parse it with `parse_events`."""
    return parse_events(read_table(spark, data_dir, table))


def is_played() -> Column:
    """Check whether play time is nonzero; a null play time counts as played."""
    return ~col(PLAY_TIME).eqNullSafe(0)


def is_labelled() -> Column:
    return col(LABEL).isin(0, 1)


def clean_log(
    log_df: DataFrame, dictionary: CategoryDictionary | None = None
) -> DataFrame:
    """Parse the log, set gender to each user's mode, encode categories and add calendar fields.

    Pass the training log's dictionary to clean a log for scoring.
    """
    parsed_df = parse_log_fields(log_df).drop("territory_code")
    dictionary = dictionary or CategoryDictionary.fit(parsed_df, CATEGORY_COLUMNS)
    imputed_df = replace_with_group_mode(parsed_df, [USER], "gender")
    encoded_df = dictionary.encode(imputed_df, CATEGORY_COLUMNS, "smallint")

    # The barrier's generator also splits a codegen method that would be too large for the JVM to compile.
    events_df = encoded_df.withColumn(
        "action_time", with_pushdown_barrier(times.whole_seconds(col(TIME)))
    )
    action_time = col("action_time")
    upload_time = col("upload_time")
    calendar_cols = {
        "action_day": times.day(action_time),
        "action_hour": times.hour(action_time),
        "action_minute": times.minute(action_time),
        "action_week": times.weekday(action_time),
        "upload_day": times.day(upload_time),
    }
    time_cols = {
        TIME: col(TIME) / 1000,
        "action_date": times.to_instant(action_time),
        "upload_date": times.to_instant(upload_time),
        **{name: part.cast("smallint") for name, part in calendar_cols.items()},
    }
    return events_df.withColumns(time_cols).drop("action_time")


def summarize_users(events_df: DataFrame) -> DataFrame:
    """Return each user's label, first `action_time`, event count and last event time.

    The label comes from the first event, so it may be null even if later events have one.
    """
    activity_aggs = {
        "action_time": F.min("action_time"),
        "event_count": count("*"),
        "last_event_time": F.max(TIME),
    }
    label = F.min(nulls_last_struct(FIRST_EVENT_ORDER))[LABEL].alias(LABEL)
    return events_df.groupBy(USER).agg(label, *alias_columns(activity_aggs))


def labelled_users(events_df: DataFrame) -> DataFrame:
    """Return the ID and label of each user labelled 0 or 1."""
    return summarize_users(events_df).select(USER, LABEL).filter(is_labelled())
