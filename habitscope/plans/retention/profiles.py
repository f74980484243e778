"""Per-viewer profile attributes and mean activity by demographic cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from habitscope.functions import times
from habitscope.functions.columns import alias_columns, passthrough_columns
from habitscope.operators.joins import LookupTable
from habitscope.operators.ordering import nulls_last_struct
from habitscope.operators.reshape import to_long
from habitscope.plans.retention.events import (
    CATEGORY_COLUMNS,
    FIRST_EVENT_ORDER,
    LABEL,
    TIME,
    USER,
)

# Feature prefix and grouping column of each cohort, and the per-user metrics averaged over it.
COHORTS = {"age": "age", "gender": "gender", "edu": "education"}
COHORT_MEASURES = ("video_nums", "hour_delta")


def select_profile_inputs(events: DataFrame) -> DataFrame:
    """Select the user, label, category, played and time columns, plus an `events` weight of 1."""
    weight = lit(1).cast("bigint").alias("events")
    return events.select(
        USER, LABEL, *CATEGORY_COLUMNS, weight, "played", TIME, "action_time"
    )


def build_viewer_profiles(profile_inputs: DataFrame) -> DataFrame:
    """Return each user's most frequent gender, first-event attributes and overall activity."""
    hour = times.hour(col("action_time"))
    activity_df = profile_inputs.withColumns(
        {"video_nums": col("events"), "min_hour": hour, "max_hour": hour}
    )
    aggs = alias_columns(
        {
            "first_event": F.min("first_event"),
            "video_nums": F.sum("video_nums"),
            "min_hour": F.min("min_hour"),
            "max_hour": F.max("max_hour"),
        }
    )
    gender_stats = activity_df.withColumn(
        "first_event", nulls_last_struct(FIRST_EVENT_ORDER)
    )
    gender_stats = gender_stats.groupBy(USER, "gender").agg(*aggs)
    by_user = gender_stats.withColumn("rarity", -col("video_nums")).groupBy(USER)
    return by_user.agg(
        F.min(nulls_last_struct(["rarity", "gender"])).alias("usual"), *aggs
    ).select(
        USER,
        "usual.gender",
        *(f"first_event.{column}" for column in FIRST_EVENT_ORDER[1:]),
        "video_nums",
        (col("max_hour") - col("min_hour")).alias("hour_delta"),
    )


def cohort_feature_name(prefix: str, metric: str) -> str:
    return f"{prefix}_{metric}_imp"


def with_cohort_means(profiles: DataFrame) -> DataFrame:
    """Add the mean activity of each user's cohorts. Null values form their own cohort."""
    long_df = to_long(
        profiles,
        COHORT_MEASURES,
        passthrough_columns(COHORTS.values()),
        "cohort",
        "value",
    )
    aggs = {metric: avg(metric) for metric in COHORT_MEASURES}
    cohort_means = LookupTable.of(
        long_df.groupBy("cohort", "value").agg(*alias_columns(aggs))
    )
    for prefix, column in COHORTS.items():
        features = {
            cohort_feature_name(prefix, metric): col(metric)
            for metric in COHORT_MEASURES
        }
        lookup = cohort_means.part(
            col("cohort") == column, **{column: col("value")}, **features
        )
        profiles = lookup.attach_to(profiles, [column], null_safe=True)
    return profiles
