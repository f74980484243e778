"""Queries that run a streaming job over all available input files and return its result.

Pass the same `folder` again to process only the files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitscope.plans.retention.events import TIME, USER, read_events
from habitscope.sources.tables import read_table_stream
from habitscope.storage import new_shared_path
from habitscope.streaming.daily_videos import DailyVideoStats
from habitscope.streaming.ingest import ingest_log
from habitscope.streaming.recency import action_recency
from habitscope.streaming.totals import hourly_retention, user_totals


def stream_user_totals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return engagement totals per user."""
    log_df = read_table_stream(spark, data_dir, "video_log")
    return user_totals(
        log_df, folder or new_shared_path(spark, "user-totals")
    ).catch_up()


def stream_hourly_retention(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return traffic and the retention rate per hour of event time."""
    log_df = read_table_stream(spark, data_dir, "video_log")
    return hourly_retention(
        log_df, folder or new_shared_path(spark, "hourly-retention")
    ).catch_up()


def stream_action_recency(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return recency and lookback counts per user and event type."""
    actions = read_table_stream(spark, data_dir, "travel_actions")
    orders = read_table_stream(spark, data_dir, "order_history")
    return action_recency(
        actions, orders, folder or new_shared_path(spark, "recency")
    ).catch_up()


def merge_daily_video_stats(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge per-video statistics by day and return them. Unchanged days in `folder` are skipped."""
    stats = DailyVideoStats(spark, folder or new_shared_path(spark, "video-stats"))
    stats.merge_days(read_events(spark, data_dir))
    return stats.read()
