"""Streaming aggregations of the video log, upserted into stored tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, pmod, when

from habitscope.functions import times
from habitscope.functions.columns import alias_columns
from habitscope.functions.statistics import count_or_null
from habitscope.plans.retention.events import (
    BEHAVIOURS,
    LABEL,
    PLAY_TIME,
    TIME,
    USER,
    is_labelled,
    parse_events,
)
from habitscope.streaming.job import StreamingJob
from habitscope.streaming.keyed_table import KeyedTable, upsert_writer


def user_totals(log_df: DataFrame, output_dir: str) -> StreamingJob:
    """Build a job that maintains each user's event counts, engagement totals and time range."""
    aggregations = {
        "video_nums_0": count("*"),
        "video_nums": count_or_null(col("played")),
        **{f"{behaviour}_counts": F.sum(f"is_{behaviour}") for behaviour in BEHAVIOURS},
        "video_playback_time_sum": F.sum(PLAY_TIME),
        "first_time": F.min(TIME),
        "last_time": F.max(TIME),
    }
    totals_df = parse_events(log_df).groupBy(USER).agg(*alias_columns(aggregations))
    return replace(_build_upsert_job(totals_df, USER, output_dir), large_state=True)


def hourly_retention(log_df: DataFrame, output_dir: str) -> StreamingJob:
    """Build a job that maintains traffic and the retention rate per hour of event time."""
    seconds = col("action_time")
    hour_start = times.to_instant(
        seconds - pmod(seconds, times.SECONDS_PER_HOUR)
    ).alias("hour_start")
    label = when(is_labelled(), col(LABEL))
    aggregations = {
        "event_count": count("*"),
        "played_count": count_if("played"),
        "labelled_count": count(label),
        "keep_proba": avg(label),
    }
    hourly_df = (
        parse_events(log_df).groupBy(hour_start).agg(*alias_columns(aggregations))
    )
    return _build_upsert_job(hourly_df, "hour_start", output_dir)


def _build_upsert_job(
    aggregated_df: DataFrame, key: str, output_dir: str
) -> StreamingJob:
    table = KeyedTable(
        aggregated_df.sparkSession, f"{output_dir}/table", [key], aggregated_df.schema
    )
    return StreamingJob(upsert_writer(aggregated_df, table), output_dir, table.read)
