"""What the model queries return, in runs of a few boosting rounds."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from inspect import signature
from itertools import product
from pathlib import Path

import pandas as pd
import pytest

from habitscope.plans.retention import model_queries as queries
from habitscope.plans.retention.features import BLOCKS
from habitscope.sources.tables import read_table
from habitscope.sql_definitions import load_sql_definition
from habitscope.storage import materialize
from tests.compare import pairwise_auc, run_sql

MIN_AUC = 0.62
EXPECTED_SCHEMAS = {
    queries.retention_staged_search: "stage:int,candidate:int,max_bin:int,min_data_in_leaf:int,"
    "feature_fraction:double,bagging_fraction:double,penalty:double,learning_rate:double,"
    "mean_auc:double,best_round:int,is_winner:boolean",
    queries.select_feature_blocks: "step_no:int,block_name:string,auc:double,kept:boolean,"
    "best_auc:double",
    queries.backtest_log_delivery: "uid:bigint,whether_to_keep:smallint,video_nums_0:bigint,"
    "score:double,predicted:int,delivery_auc:double,delivery_accuracy:double",
    queries.retention_grid_search: "candidate:int,max_depth:int,learning_rate:double,"
    "accuracy_0:double,accuracy_1:double,accuracy_2:double,mean_accuracy:double,is_best:boolean",
    queries.retention_stacked_submission: "split_name:string,uid:bigint,whether_to_keep:smallint,"
    "fold:int,score_1:double,score_2:double,score_3:double,preds:int",
    queries.retention_train_model: "uid:bigint,split_name:string,whether_to_keep:smallint,"
    "score:double,best_round:int,validation_auc:double",
    queries.feature_importance: "feature_name:string,importance:bigint,importance_rank:int",
    queries.cv_learning_curve: "round_no:int,auc_0:double,auc_1:double,auc_2:double,"
    "mean_auc:double,is_best:boolean",
    queries.feature_label_correlation: "feature_name:string,user_count:bigint,mean_kept:double,"
    "mean_lost:double,correlation:double",
}


@pytest.fixture(scope="module")
def features(spark, medium_tables):
    builders = queries.retention_features, queries.retention_test_features
    return [materialize(build(spark, medium_tables)) for build in builders]


@pytest.fixture(scope="module")
def outputs(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def result(spark, medium_tables, features, outputs):
    """Gives a query's rows. All run side by side, on feature tables that are built once."""

    def run(query) -> pd.DataFrame:
        options = {"max_rounds": 2, "output": str(outputs / query.__name__)}
        taken = {
            name: options[name]
            for name in signature(query).parameters
            if name in options
        }
        table = query(spark, medium_tables, **taken)
        assert table.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
        return table.toPandas()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(queries, "retention_features", lambda *_: features[0])
        patch.setattr(queries, "retention_test_features", lambda *_: features[1])
        runs = {query: pool.submit(run, query) for query in EXPECTED_SCHEMAS}
    return lambda query: runs[query].result()


def assert_marks_first_best(rows: pd.DataFrame, measure: str, mark: str) -> None:
    assert rows.index[rows[mark]].tolist() == [rows[measure].idxmax()]


def test_training_reports_the_auc_of_its_scores(result, medium_tables):
    users = result(queries.retention_train_model)
    split = run_sql(load_sql_definition("holdout_split"), medium_tables).to_pandas()
    assert len(users.merge(split)) == len(users) == len(split)
    validation = users.query("split_name == 'validation'")
    auc = pairwise_auc(validation.whether_to_keep, validation.score)
    assert (
        users.validation_auc.unique().tolist() == [pytest.approx(auc)] and auc > MIN_AUC
    )
    assert users.best_round.nunique() == 1


def test_importance_ranks_by_splits_and_then_by_name(result):
    ranked = result(queries.feature_importance)
    in_order = ranked.sort_values(
        ["importance", "feature_name"], ascending=[False, True]
    )
    assert in_order.importance_rank.tolist() == list(range(1, 155))
    assert (ranked.importance > 0).sum() >= 5


def test_the_learning_curve_marks_its_best_round(result):
    curve = result(queries.cv_learning_curve)
    assert curve.round_no.tolist() == [1, 2] and curve.mean_auc.max() > MIN_AUC
    assert curve.mean_auc.tolist() == pytest.approx(
        curve.filter(like="auc_").mean(axis=1).tolist()
    )
    assert_marks_first_best(curve, "mean_auc", "is_best")


def test_the_grid_is_numbered_by_depth_and_then_rate(result):
    grid = result(queries.retention_grid_search)
    expected = enumerate(product((5, 6), (0.01, 0.02, 0.05, 0.1)), 1)
    assert grid.iloc[:, :3].to_numpy().tolist() == [
        [n, *values] for n, values in expected
    ]
    assert grid.mean_accuracy.max() > 0.64
    assert_marks_first_best(grid, "mean_accuracy", "is_best")


def test_each_stage_hands_its_winner_on(result):
    report = result(queries.retention_staged_search)
    tuned = [
        ["max_bin", "min_data_in_leaf"],
        ["feature_fraction", "bagging_fraction"],
        ["penalty"],
    ]
    assert report[tuned[0]][:4].to_numpy().tolist() == [
        [40, 10],
        [40, 20],
        [50, 10],
        [50, 20],
    ]
    assert report.iloc[0, 4:8].tolist() == [0.8, 0.9, 0, 0.01]
    for (stage, rows), size, names in zip(
        report.groupby("stage"), (4, 2, 7, 3), [*tuned, []]
    ):
        assert rows.candidate.tolist() == list(range(1, size + 1))
        assert_marks_first_best(rows, "mean_auc", "is_winner")
        for name in names:
            assert set(report[name][report.stage > stage]) == set(
                rows[name][rows.is_winner]
            )
    assert rows.mean_auc.max() > MIN_AUC


def test_a_block_is_kept_only_if_it_raises_the_auc(result):
    steps = result(queries.select_feature_blocks)
    assert steps.block_name.tolist() == list(BLOCKS)
    assert steps.kept.equals(steps.auc > steps.best_auc.shift(fill_value=0.5))
    assert (
        steps.best_auc.equals(steps.auc.cummax().clip(0.5))
        and steps.best_auc.max() > 0.65
    )


def test_correlations_equal_those_of_pandas(result, features):
    users = features[0].where("whether_to_keep IN (0, 1)").toPandas().astype(float)
    values = users.drop(columns=["uid", "whether_to_keep"])
    report = result(queries.feature_label_correlation).set_index("feature_name")
    assert report.user_count.to_dict() == values.count().to_dict()
    expected = users.corr().whether_to_keep[report.index].tolist()
    assert report.correlation.tolist() == pytest.approx(expected, abs=1e-9, nan_ok=True)


def test_the_stacked_submission_generalises(result):
    validation = result(queries.retention_stacked_submission).query(
        "split_name == 'validation'"
    )
    for score in ("score_1", "score_2", "score_3"):
        assert pairwise_auc(validation.whether_to_keep, validation[score]) > MIN_AUC
    assert (validation.preds == validation.whether_to_keep).mean() > 0.55
