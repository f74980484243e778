"""Queries that inspect, clean and summarise the video log. Each reads its tables from `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, lit

from habitscope.functions.columns import passthrough_columns
from habitscope.functions.text import split_tags
from habitscope.functions.times import elapsed_days
from habitscope.operators.aggregates import (
    Stat,
    attach_stats,
    summarize_measures,
    with_group_stats,
)
from habitscope.operators.cleaning import (
    drop_constant_columns,
    normalize_missing,
    profile_columns,
)
from habitscope.operators.encoding import CategoryDictionary
from habitscope.operators.joins import lookup_join
from habitscope.operators.ordering import descending, first_per_key, head
from habitscope.operators.sequences import with_gaps
from habitscope.operators.windows import with_row_number
from habitscope.plans.retention import items
from habitscope.plans.retention.events import (
    CATEGORY_COLUMNS,
    PLAY_TIME,
    TIME,
    USER,
    clean_log,
    read_events,
)
from habitscope.plans.retention.users import (
    find_inconsistent_users,
    user_tag_documents,
    user_tag_chunks,
)
from habitscope.sources.tables import read_table
from habitscope.storage import materialize, new_shared_path

EVENT_ORDER = (USER, TIME, "vid")


def profile_log_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count missing and distinct values per column, and write the log without constant columns."""
    log_df = read_table(spark, data_dir, "video_log")
    profile_df = materialize(
        profile_columns(normalize_missing(log_df, marker_is_value=["is_show"]))
    )
    pruned_df = drop_constant_columns(log_df, profile_df)
    if pruned_df.columns:
        pruned_df.write.parquet(output or new_shared_path(spark, "trimmed-log"))
    return profile_df.drop("char_count")


def inconsistent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with conflicting gender, age, education or label values, or several active days."""
    return find_inconsistent_users(read_table(spark, data_dir, "video_log"))


def category_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the encoding dictionary for the six categorical columns."""
    path = output or new_shared_path(spark, "dictionary")
    return CategoryDictionary.fit(
        read_events(spark, data_dir), CATEGORY_COLUMNS, path
    ).table


def clean_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed events with encoded categories, imputed gender and calendar fields."""
    return clean_log(read_table(spark, data_dir, "video_log"))


def sort_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event a global row number, ordered by user, time and video."""
    events_df = read_table(spark, data_dir, "video_log").select(*EVENT_ORDER)
    return with_row_number(events_df, [], EVENT_ORDER, "row_no").select(
        "row_no", *EVENT_ORDER
    )


def head_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first `count` events, ordered by user, time and video."""
    return head(
        read_table(spark, data_dir, "video_log").select(*EVENT_ORDER),
        EVENT_ORDER,
        count,
    )


def rank_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's events by descending play time."""
    events_df = read_events(spark, data_dir).select(USER, "vid", TIME, PLAY_TIME)
    ranked_df = with_row_number(
        events_df, [USER], [descending(PLAY_TIME), TIME, "vid"], "play_rank"
    )
    return ranked_df.select(USER, "play_rank", "vid", TIME, PLAY_TIME)


def first_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's earliest event, with its video and recommendation feed."""
    events_df = read_events(spark, data_dir).select(*EVENT_ORDER, "recommended_type")
    return first_per_key(events_df, [USER], [TIME, "vid"])


def played_event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each played event with the seconds since the user's previous played event."""
    played_df = read_events(spark, data_dir).filter("played").select(USER, TIME)
    gaps_df = with_gaps(played_df, [USER], TIME, {"played_gap": lit(True)})
    return gaps_df.withColumn("played_gap", col("played_gap") / 1000)


def tag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and distinct videos per tag."""
    events_df = read_events(spark, data_dir)
    tags_df = events_df.select("vid", explode(split_tags(col("tag"))).alias("tag"))
    return tags_df.groupBy("tag").agg(
        F.count("*").alias("times_met"), count_distinct("vid").alias("video_count")
    )


def tag_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each user's tags into one document, in chronological order."""
    return user_tag_documents(read_events(spark, data_dir))


def tag_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag documents in bounded-size chunks, to support documents of any length."""
    return user_tag_chunks(read_events(spark, data_dir))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise duration, play time and video age over all events, with exact quartiles."""
    age_days = elapsed_days(col("upload_time"), col("action_time"))
    measures = {
        **passthrough_columns(["video_duration", PLAY_TIME]),
        "age_days": age_days,
    }
    return summarize_measures(read_events(spark, data_dir), measures)


def attach_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add eight creator-level play time statistics to each event."""
    events_df = read_events(spark, data_dir).select(
        USER, "vid", TIME, "creator", PLAY_TIME
    )
    agg_names = ("count", "nunique", "median", "mean", "sum", "max", "min", "std")
    return with_group_stats(
        events_df, ["creator"], [Stat(n, PLAY_TIME, f"play_{n}") for n in agg_names]
    )


def zero_filled_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eleven play time statistics per user in the embedding table, filling nulls with 0."""
    users_df = read_table(spark, data_dir, "user_embeddings").select(
        USER, "class_emb_0"
    )
    agg_names = (
        "count",
        "nunique",
        "mean",
        "std",
        "var",
        "max",
        "min",
        "sum",
        "median",
    )
    upper_quartile = Stat("quantile", PLAY_TIME, probability=0.75)
    skew = Stat("skew", PLAY_TIME)
    stats = [*(Stat(name, PLAY_TIME) for name in agg_names), upper_quartile, skew]
    stats_df = attach_stats(
        users_df, read_events(spark, data_dir), [USER], stats, fill=0
    )
    return stats_df.withColumn(skew.output([USER]), F.round(skew.output([USER]), 9))


def played_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the durations of played videos per user in the embedding table; null if none."""
    users_df = read_table(spark, data_dir, "user_embeddings").select(USER)
    is_played = col("played")
    agg_names = ("mean", "sum", "count", "max", "min", "std")
    stats = [
        Stat(name, "video_duration", f"played_duration_{name}", is_played)
        for name in agg_names
    ]
    return attach_stats(users_df, read_events(spark, data_dir), [USER], stats)


def hot_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count videos, viewers and events per creator, and flag those at least average on all three."""
    return items.creator_popularity(read_events(spark, data_dir))


def approx_creator_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per creator, and estimate distinct viewers and videos."""
    return items.estimate_creator_reach(read_events(spark, data_dir))


def hot_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event count, viewer count and mean completion per video.

    Videos that are at least average on all three are flagged as hot.
    """
    return items.compute_video_stats(read_events(spark, data_dir), age=False)


def hot_video_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events on popular videos, with each event's completion rate and the video's mean."""
    events_df = read_events(spark, data_dir)
    hot_videos_df = items.compute_video_stats(events_df, age=False).filter(
        col("whether_hot_video") == 1
    )
    mean_completion_df = hot_videos_df.select("vid", "one_video_play_per")
    return lookup_join(
        events_df.select(*EVENT_ORDER, "completion"),
        mean_completion_df,
        ["vid"],
        "inner",
    )


def video_age_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's mean age at view time and its exact quartile bin."""
    videos_df = items.compute_video_stats(
        read_events(spark, data_dir), popularity=False
    )
    return videos_df.select("vid", "mean_age_days", "age_bin")


def approx_video_age_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `video_age_bins` with approximate quartiles, and include them in the output."""
    events_df = read_events(spark, data_dir)
    return items.compute_video_stats(
        events_df, popularity=False, rank_error=items.QUARTILE_RANK_ERROR
    )
