"""Viewer-level queries for individual feature blocks and the full feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from habitscope.operators.encoding import CategoryDictionary
from habitscope.plans.retention.events import LABEL, read_events
from habitscope.plans.retention.features import build_viewer_features
from habitscope.plans.retention.viewers import ENCODED_COLUMNS
from habitscope.sources.tables import read_table


def retention_features(
    spark: SparkSession, data_dir: str, dictionary: CategoryDictionary | None = None
) -> DataFrame:
    """Return the label and all 154 features for each user in the training log."""
    log_df = read_table(spark, data_dir, "video_log")
    return build_viewer_features(
        log_df, read_table(spark, data_dir, "keep_priors"), dictionary=dictionary
    )


def retention_test_features(
    spark: SparkSession, data_dir: str, dictionary: CategoryDictionary | None = None
) -> DataFrame:
    """Return all 154 features for each test user, using the training log's category encoding."""
    dictionary = dictionary or CategoryDictionary.fit(
        read_events(spark, data_dir), ENCODED_COLUMNS
    )
    log_df = read_table(spark, data_dir, "video_log_test")
    priors_df = read_table(spark, data_dir, "keep_priors")
    return build_viewer_features(log_df, priors_df, dictionary=dictionary).drop(LABEL)


def viewer_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and encoded demographics, including imputed gender."""
    return _block(spark, data_dir, "spine")


def viewer_time_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise days from events and uploads to the anchor date, and video age at view time."""
    return _block(spark, data_dir, "time_deltas")


def viewer_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of completion rate, and event counts per band."""
    return _block(spark, data_dir, "completion")


def viewer_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and rates of shows, clicks, likes, comments and forwards."""
    return _block(spark, data_dir, "engagement")


def viewer_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute watch time relative to video duration, and the share of unplayed videos."""
    return _block(spark, data_dir, "watch_time")


def viewer_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct creators, categories and installation channels."""
    return _block(spark, data_dir, "breadth")


def viewer_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each of the six supplied retention priors over the user's events."""
    log_df = read_table(spark, data_dir, "video_log")
    return build_viewer_features(
        log_df, read_table(spark, data_dir, "keep_priors"), ["priors"]
    )


def viewer_band_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and rates of the five behaviours per completion band."""
    return _block(spark, data_dir, "band_engagement")


def viewer_tag_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distinct tag count and its ratio to event counts."""
    return _block(spark, data_dir, "tag_diversity")


def viewer_active_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest and latest active hours, and the span between them."""
    return _block(spark, data_dir, "active_hours")


def viewer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag how recently the user was active before the prediction day."""
    return _block(spark, data_dir, "recency")


def viewer_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the time between consecutive events and between consecutive played events."""
    return _block(spark, data_dir, "gaps")


def viewer_recommendation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recommendation feeds served and played, and find the most and least frequent."""
    return _block(spark, data_dir, "recommendation_mix")


def viewer_hot_item_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and shares of popular creators and videos in the user's viewing history."""
    return _block(spark, data_dir, "hot_item_affinity")


def viewer_content_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the user's preference for older videos."""
    return _block(spark, data_dir, "content_age")


def viewer_cohort_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean activity of the user's age, gender and education cohorts."""
    return _block(spark, data_dir, "cohort_means")


def _block(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return build_viewer_features(
        read_table(spark, data_dir, "video_log"), blocks=[name]
    )
