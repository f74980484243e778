from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from habitscope.operators.aggregates import (
    Stat,
    attach_stats,
    summarize_measures,
    flag_above_means,
    group_stats,
    with_group_stats,
    with_quartile_bins,
)
from tests.frames import create_df, physical_plan, collect_sorted


@pytest.fixture
def facts(spark):
    rows = [("a", 1.0), ("a", 3.0), ("empty", None), (None, 9.0)]
    return create_df(spark, rows, key="string", value="double")


def test_statistics_match_pandas_on_skewed_data(spark, at_scale):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {
            "key": np.where(rng.random(900) < 0.5, 0, rng.integers(1, 9, 900)),
            "value": np.where(
                rng.random(900) < 0.3, 0, rng.exponential(50, 900).round(1)
            ),
        }
    )
    stat_names = [
        "count",
        "nunique",
        "sum",
        "mean",
        "min",
        "max",
        "std",
        "var",
        "skew",
        "median",
    ]
    probabilities = (0.0, 0.1, 0.75, 1.0)
    stats = [Stat(name, "value") for name in stat_names]
    stats += [
        Stat("quantile", "value", f"q{i}", probability=p)
        for i, p in enumerate(probabilities)
    ]
    stats += [Stat("median", "value", "positive_median", where=col("value") > 0)]

    groups = pdf.groupby("key").value
    expected = [groups.agg(name) for name in stat_names] + [
        groups.quantile(p) for p in probabilities
    ]
    expected.append(pdf[pdf.value > 0].groupby("key").value.median())
    df = create_df(spark, pdf.itertuples(index=False), key="bigint", value="double")
    actual = np.array(collect_sorted(group_stats(df, ["key"], stats)))[:, 1:]
    np.testing.assert_allclose(actual, np.column_stack(expected), rtol=1e-9)


def test_conditional_statistics_use_a_single_shuffle(spark):
    df = spark.range(100).selectExpr("id % 7 AS key", "id")
    stats = [Stat("mean", "id", f"above_{n}", col("id") > n) for n in range(20)]
    assert physical_plan(group_stats(df, ["key"], stats)).count("Exchange") == 1


def test_group_statistics_are_joined_to_each_row(facts):
    stats = [
        Stat(name, "value", name) for name in ("count", "nunique", "sum", "median")
    ]
    assert collect_sorted(with_group_stats(facts, ["key"], stats).drop("value")) == [
        ("a", 2, 2, 4.0, 2.0),
        ("a", 2, 2, 4.0, 2.0),
        ("empty", 0, 0, 0.0, None),
        (None, None, None, None, None),
    ]


@pytest.mark.parametrize("fill", [None, 0])
def test_fills_undefined_statistics_and_preserves_spine_nulls(spark, facts, fill):
    spine_df = create_df(
        spark, [("a", 1), ("absent", None), ("empty", None)], key="string", own="int"
    )
    result_df = attach_stats(
        spine_df, facts, ["key"], [Stat("count", "value"), Stat("max", "value")], fill
    )
    assert result_df.columns == ["key", "own", "value_key_count", "value_key_max"]
    assert collect_sorted(result_df) == [
        ("a", 1, 2, 3.0),
        ("absent", None, fill, fill),
        ("empty", None, fill, fill),
    ]


def test_distinct_counts_stay_exact_when_computed_with_median(spark):
    df = create_df(
        spark, [(1, 2**60), (1, 2**60 + 1), (2, None)], key="int", value="bigint"
    )
    stats = [Stat("nunique", "value", "distinct"), Stat("median", "value")]
    result_df = with_group_stats(df, ["key"], stats)
    assert collect_sorted(result_df, "key", "distinct") == [(1, 2), (1, 2), (2, 0)]


def test_rejects_unknown_statistics_and_output_name_collisions(facts):
    with pytest.raises(ValueError, match="Unknown"):
        Stat("mode", "value")
    with pytest.raises(ValueError, match="same output"):
        group_stats(
            facts, ["key"], [Stat("min", "value", "x"), Stat("max", "value", "x")]
        )
    with pytest.raises(ValueError, match="existing"):
        with_group_stats(facts, ["key"], [Stat("min", "value", "value")])


def test_summarize_measures_handles_empty_input(facts):
    summary_df = summarize_measures(facts.limit(0), {"value": col("value")})
    assert collect_sorted(summary_df) == [("value", 0, *[None] * 7)]


def test_value_equal_to_mean_is_flagged_despite_rounding_error(spark):
    df = create_df(spark, zip([0.1, 0.2, 0.3, None]), value="double").coalesce(1)
    flagged_df = flag_above_means(df, ["value"], "hot")
    assert collect_sorted(flagged_df) == [(0.1, 0), (0.2, 1), (0.3, 1), (None, 0)]


@pytest.mark.parametrize("rank_error", [0.0, 0.01])
def test_quartile_bins_are_null_for_all_null_input(spark, rank_error):
    df = create_df(spark, [(None,)], value="double")
    assert collect_sorted(with_quartile_bins(df, "value", "bin", rank_error)) == [
        (None,) * 5
    ]
