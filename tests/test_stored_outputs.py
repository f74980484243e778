"""Tests for the outputs that queries write in addition to returning a result."""

from __future__ import annotations

import pytest

from habitscope.operators.encoding import CategoryDictionary
from habitscope.plans.retention import log_queries, model_queries
from habitscope.plans.retention.events import CATEGORY_COLUMNS, clean_log
from habitscope.plans.retention.features import build_viewer_features
from habitscope.plans.travel.feature_queries import traveller_suffix_rates
from habitscope.sources.reports import read_score_log
from habitscope.sources.tables import read_table
from tests.frames import collect_sorted


def test_profiling_writes_log_without_constant_column(spark, small_tables, tmp_path):
    log_queries.profile_log_columns(spark, small_tables, str(tmp_path / "log"))
    expected_df = read_table(spark, small_tables, "video_log").drop("territory_code")
    assert collect_sorted(spark.read.parquet(str(tmp_path / "log"))) == collect_sorted(
        expected_df
    )


def test_saved_dictionary_encodes_test_log(spark, small_tables, tmp_path):
    log_queries.category_dictionary(spark, small_tables, str(tmp_path / "codes"))
    log_df = read_table(spark, small_tables, "video_log_test")
    cleaned_df = clean_log(
        log_df, CategoryDictionary.load(spark, str(tmp_path / "codes"))
    )
    assert cleaned_df.dropna(subset=CATEGORY_COLUMNS).count() == log_df.count()


def test_fitted_priors_can_replace_supplied_priors(spark, small_tables, tmp_path):
    model_queries.fit_retention_priors(spark, small_tables, str(tmp_path / "priors"))
    priors_df = spark.read.parquet(str(tmp_path / "priors"))
    assert priors_df.schema == read_table(spark, small_tables, "keep_priors").schema

    log_df = read_table(spark, small_tables, "video_log").filter(
        "whether_to_keep IN ('0', '1')"
    )
    user_means = collect_sorted(
        build_viewer_features(log_df, priors_df, ["priors"]).drop("uid")
    )
    assert user_means and all(0 <= mean <= 1 for row in user_means for mean in row)


def test_writes_test_users_separately_without_label(spark, small_tables, tmp_path):
    users_df = model_queries.stack_users_with_embeddings(
        spark, small_tables, str(tmp_path)
    )
    train_df, test_df = (
        spark.read.parquet(str(tmp_path / split)) for split in ("train", "test")
    )
    assert train_df.count() + test_df.count() == users_df.count()
    assert set(train_df.columns) - set(test_df.columns) == {"whether_to_keep"}


def test_fold_reports_are_appended_to_score_log(spark, small_tables, tmp_path):
    for _ in range(2):
        report = model_queries.fold_score_report(spark, small_tables, str(tmp_path))
    assert collect_sorted(
        read_score_log(spark, str(tmp_path)), *report.columns
    ) == collect_sorted(report.union(report))


@pytest.mark.parametrize("query", [model_queries.holdout_split, traveller_suffix_rates])
def test_rerun_reuses_complete_output_and_rebuilds_incomplete_output(
    spark, small_tables, tmp_path, query
):
    def rerun_and_count_attempts() -> int:
        assert collect_sorted(query(spark, small_tables, str(tmp_path))) == first_result
        return len(list(tmp_path.iterdir()))

    first_result = collect_sorted(query(spark, small_tables, str(tmp_path)))
    assert rerun_and_count_attempts() == 1
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    assert rerun_and_count_attempts() == 2
