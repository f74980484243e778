"""Tests for the operators, scans and shuffles in each job's physical plan."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from habitscope.operators.feature_table import SharedAggregation
from habitscope.plans.retention import feature_queries as viewers
from habitscope.plans.retention.features import build_viewer_features
from habitscope.plans.retention.log_queries import clean_event_log
from habitscope.plans.retention.model_queries import assign_folds
from habitscope.plans.travel.feature_queries import propensity_features
from habitscope.sources.tables import read_table
from tests.frames import is_jit_compilable, counting_rows_read, physical_plan

UNSCALABLE_PLAN_PATTERNS = (
    "Python",
    "Pandas",
    "Cartesian",
    "NestedLoop",
    "SinglePartition",
    "percentile(",
)


@pytest.mark.parametrize(
    "query", [viewers.retention_features, propensity_features, assign_folds]
)
def test_jobs_stay_distributed_and_in_the_jvm(spark, medium_tables, query):
    plan = physical_plan(query(spark, medium_tables))
    assert [pattern for pattern in UNSCALABLE_PLAN_PATTERNS if pattern in plan] == []


def test_feature_block_prunes_unused_columns(spark, small_tables):
    plan = physical_plan(viewers.viewer_recency(spark, small_tables))
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<uid:bigint,timestamp_of_behavior:bigint>"
    ]


def test_feature_blocks_share_one_scan_and_one_shuffle(spark, small_tables):
    blocks = [
        "time_deltas",
        "completion",
        "engagement",
        "watch_time",
        "band_engagement",
        "recency",
    ]
    features_df = build_viewer_features(
        read_table(spark, small_tables, "video_log"), blocks=blocks
    )
    assert len(features_df.columns) > 100
    plan = physical_plan(features_df)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_feature_job_scans_log_at_most_six_times_with_skew_handling(
    spark, small_tables, at_scale
):
    event_count = read_table(spark, small_tables, "video_log").count()
    with counting_rows_read(spark, "video_log.parquet") as rows_read:
        features_df = viewers.retention_features(spark, small_tables)
        features_df.collect()
    assert "_slice" in physical_plan(features_df)
    assert 3 * event_count <= sum(rows_read) <= 6 * event_count


def test_shared_aggregate_does_not_rescan_source(spark, small_tables):
    actions_df = read_table(spark, small_tables, "travel_actions")
    total_rows = actions_df.count()
    user_agg = SharedAggregation("actions", "userid", lambda _: actions_df)
    count_col = user_agg.measure(count("*"))
    get_last_times = user_agg.share(F.max("action_time"), "last_time")
    with counting_rows_read(spark, "travel_actions.parquet") as rows_read:
        last_time_by_user = dict(get_last_times().collect())
        assert user_agg.build().agg(F.sum(count_col)).first()[0] == total_rows
    assert sum(rows_read) == total_rows
    assert last_time_by_user == dict(
        actions_df.groupBy("userid").max("action_time").collect()
    )


def test_clean_event_log_is_jit_compilable(spark, small_tables):
    cleaned_df = clean_event_log(spark, small_tables)
    cleaned_df.collect()
    assert is_jit_compilable(cleaned_df)
