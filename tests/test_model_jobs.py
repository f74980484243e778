"""End-to-end tests for the model jobs, using only a few boosting rounds."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from habitscope.plans.retention import model_queries
from habitscope.plans.retention.features import BLOCKS, get_feature_names_by_block
from habitscope.sources.tables import read_table
from habitscope.sql_definitions import load_sql_definition
from habitscope.storage import load_stored
from tests.compare import assert_same_table, pairwise_auc, run_sql
from tests.frames import collect_sorted

MIN_AUC = 0.62


def read_csv_folder(folder: Path, **options) -> pd.DataFrame:
    return pd.concat(pd.read_csv(path, **options) for path in folder.glob("part-*"))


@pytest.fixture(scope="module")
def run(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("retention")


@pytest.fixture(scope="module")
def scored(spark, medium_tables, run) -> pd.DataFrame:
    """Return test user scores, writing the features, dataset splits and model to `run`."""
    return model_queries.retention_score_test_users(
        spark, medium_tables, str(run), 3
    ).toPandas()


@pytest.fixture(scope="module")
def sets(spark, run, scored):
    return load_stored(spark, str(run / "sets"))


def test_all_test_users_are_scored_and_active_users_score_higher(medium_tables, scored):
    activity = run_sql(
        "SELECT uid, count(*) AS events FROM video_log_test GROUP BY uid", medium_tables
    )
    users_pdf = activity.to_pandas().merge(scored, how="outer", validate="1:1")
    assert users_pdf.score.between(0, 1).all()
    assert (users_pdf.predicted == (users_pdf.score > 0.5)).all()
    is_active = users_pdf.events > users_pdf.events.median()
    assert users_pdf.score[is_active].mean() > users_pdf.score[~is_active].mean()


def test_scoring_features_match_training_feature_definitions(
    spark, medium_tables, run, scored
):
    # Both logs contain the same categories, so encoding the test log yields the training codes.
    training_log_sql = "SELECT *, NULL::VARCHAR AS whether_to_keep FROM video_log_test"
    statement = f"WITH video_log AS ({training_log_sql}) {load_sql_definition('retention_features')}"
    expected = run_sql(statement, medium_tables).drop_columns("whether_to_keep")
    assert_same_table(
        spark.read.parquet(str(run / "test_features")).toArrow(), expected
    )


def test_feature_blocks_match_feature_table_columns(spark, medium_tables, sets):
    blocks = get_feature_names_by_block(read_table(spark, medium_tables, "video_log"))
    assert list(blocks) == list(BLOCKS)
    feature_names = [name for block in blocks.values() for name in block]
    assert feature_names == sets.drop("uid", "whether_to_keep", "split_name").columns


def test_out_of_fold_scores_work_with_any_classifier(spark, medium_tables):
    classifier = LogisticRegression(maxIter=10, regParam=0.01)
    predictions_pdf = model_queries.out_of_fold_predict(
        spark, medium_tables, classifier, folds=3
    ).toPandas()
    train_pdf = predictions_pdf.query("origin == 'train'")
    test_pdf = predictions_pdf.query("origin == 'test'")
    assert (
        train_pdf.uid.is_unique and (test_pdf.groupby("uid").fold.nunique() == 3).all()
    )
    assert pairwise_auc(train_pdf.whether_to_keep, train_pdf.score) > MIN_AUC
