"""Tests that approximate queries match exact results within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from habitscope.plans.retention import items
from habitscope.plans.retention.log_queries import (
    approx_creator_reach,
    approx_video_age_bins,
)
from habitscope.plans.retention.model_queries import approx_event_auc
from habitscope.sql_definitions import load_sql_definition
from tests.compare import pairwise_auc, run_sql
from tests.frames import collect_sorted


def test_creator_reach_is_close_to_the_exact_counts(spark, medium_tables):
    exact = run_sql(load_sql_definition("hot_creators"), medium_tables).to_pylist()
    assert collect_sorted(approx_creator_reach(spark, medium_tables)) == [
        (
            row["creator"],
            row["creator_play_times"],
            pytest.approx(row["creator_fans_num"], rel=0.05),
            pytest.approx(row["video_count_creator"], rel=0.05),
        )
        for row in sorted(exact, key=lambda row: row["creator"])
    ]


def test_distinct_count_estimates_ignore_duplicates_and_row_order(spark):
    events_df = spark.range(1, 2**16, numPartitions=1).selectExpr(
        "string(floor(log2(id + 0.5))) AS creator", "id AS uid", "id div 4 AS vid"
    )
    baseline = collect_sorted(items.estimate_creator_reach(events_df))
    assert all(fans == pytest.approx(plays, rel=0.03) for _, plays, fans, _ in baseline)
    result_df = items.estimate_creator_reach(
        events_df.union(events_df.where("uid % 2 = 0")).repartition(7)
    )
    assert [row[2:] for row in collect_sorted(result_df)] == [
        row[2:] for row in baseline
    ]


def test_approx_quartiles_are_within_rank_error(spark, medium_tables):
    videos_pdf = approx_video_age_bins(spark, medium_tables).toPandas()
    (edges,) = videos_pdf[["q1", "q2", "q3"]].drop_duplicates().to_numpy()
    mean_ages = videos_pdf.mean_age_days
    for probability, edge in zip((0.25, 0.5, 0.75), edges):
        assert (mean_ages < edge).sum() <= (probability + 0.005) * mean_ages.count() + 1
        assert (mean_ages <= edge).sum() >= (
            probability - 0.005
        ) * mean_ages.count() - 1
    expected = np.where(mean_ages > 0, np.searchsorted(edges, mean_ages), np.nan)
    np.testing.assert_array_equal(videos_pdf.age_bin, expected)


def test_approx_event_auc_is_close_to_pairwise_auc(spark, small_tables):
    events_pdf = run_sql(load_sql_definition("parsed_events"), small_tables).to_pandas()
    report = collect_sorted(approx_event_auc(spark, small_tables))
    assert len(report) == 4
    for name, positives, negatives, auc in report:
        valid_pdf = events_pdf[
            events_pdf[name].notna() & events_pdf.whether_to_keep.isin([0, 1])
        ]
        assert (positives, positives + negatives) == (
            valid_pdf.whether_to_keep.sum(),
            len(valid_pdf),
        )
        assert auc == pytest.approx(
            pairwise_auc(valid_pdf.whether_to_keep, valid_pdf[name]), abs=0.004
        )
