"""Tests for data splits and evaluation metrics on synthetic data with a known signal."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from habitscope.functions.columns import passthrough_columns
from habitscope.learning import metrics, splits
from habitscope.learning.splits import FOLD, SPLIT
from tests.compare import pairwise_auc
from tests.frames import create_df, collect_sorted

FEATURE_NAMES = ["signal", "noise", "constant", "gappy"]


@pytest.fixture(scope="module")
def users(spark):
    """Return synthetic users whose label correlates with `signal`.

    `gappy` is null more often for positive labels, and 50 users have no fold.
    """
    rng = np.random.default_rng(5)
    rows = []
    for key in range(600):
        signal = rng.normal()
        label = int(signal + rng.normal() > 0)
        nullable_feature = None if rng.random() < 0.2 + 0.5 * label else rng.random()
        rows.append(
            (
                key,
                label,
                key % 3 if key >= 50 else None,
                signal,
                rng.random(),
                0.1,
                nullable_feature,
            )
        )
    schema = {
        "key": "int",
        "kept": "int",
        FOLD: "int",
        **dict.fromkeys(FEATURE_NAMES, "double"),
    }
    return create_df(spark, rows, **schema).withColumn(
        SPLIT, splits.assign_holdout_split("key", seed=1)
    )


def compute_auc(scored_df) -> float:
    return pairwise_auc(*zip(*collect_sorted(scored_df, "kept", "score")))


@pytest.mark.parametrize(
    ("size", "expected"), [(7, [0, 0, 1, 1, 2, 3, 4]), (3, [0, 1, 2])]
)
def test_contiguous_folds_assign_remainder_to_first_folds(spark, size, expected):
    folds_df = splits.with_contiguous_folds(spark.range(size), "id", 5)
    assert [fold for _, fold in collect_sorted(folds_df)] == expected


def test_auc_counts_ties_as_half_and_requires_both_classes(spark):
    rows = [
        ("a", 0, 0.1),
        ("a", 0, 0.5),
        ("a", 1, 0.5),
        ("a", 1, 0.9),
        ("a", 1, None),
        ("a", 2, 0.0),
    ]
    df = create_df(
        spark, [*rows, ("b", 1, 0.7)], group="string", kept="int", score="double"
    )
    assert collect_sorted(metrics.evaluate_scores(df, "score", "kept", ["group"])) == [
        ("a", 2, 2, 0.875, 0.75),
        ("b", 1, 0, None, 1.0),
    ]


def test_partitioned_auc_matches_pairwise_auc(at_scale, users):
    scored_df = users.withColumn("score", F.round("signal", 2))
    result = metrics.evaluate_scores(scored_df, "score", "kept").first()
    assert result.auc == pytest.approx(compute_auc(scored_df))


def test_approx_auc_is_robust_to_outliers_and_heavy_ties(spark):
    df = spark.range(60_000).selectExpr(
        "int(id % 3 = 0) AS kept",
        "randn(1) + int(id % 3 = 0) AS smooth",
        "if(rand(2) < 0.7, 0, floor(rand(3) * 3) + int(id % 3 = 0)) AS tied",
        "if(rand(4) < 0.02, 1e15, rand(5) - int(id % 3 = 0) / 5) AS spiky",
        "if(id % 3 = 0, 1, NULL) AS one_class",
    )
    scores = passthrough_columns(df.columns[1:])
    exact = collect_sorted(metrics.compute_exact_auc(df, scores, "kept"))
    approximate = collect_sorted(metrics.compute_approx_auc(df, scores, "kept"))
    assert approximate == [
        (*row[:3], pytest.approx(row[3], abs=0.004)) for row in exact
    ]


def test_correlations_match_pandas_and_are_null_for_constants(users):
    correlations_df = metrics.label_correlations(users, FEATURE_NAMES, "kept")
    report = {row[0]: row[1:] for row in collect_sorted(correlations_df)}
    assert report.pop("constant")[-1] is None
    pdf = users.toPandas()
    for name, actual in report.items():
        means = pdf.groupby("kept")[name].mean()
        assert actual == pytest.approx(
            (pdf[name].count(), means[1], means[0], pdf[name].corr(pdf.kept))
        )
