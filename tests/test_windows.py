"""Sliced windows must match native Spark windows while splitting skewed groups across tasks."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from habitscope.operators import skew
from habitscope.operators.ordering import SortKey, descending
from habitscope.operators.skew import SLICE, slice_hot_groups
from habitscope.operators.windows import (
    lag,
    lead,
    with_row_number,
    group_aggregate,
    preceding,
    running_aggregate,
    with_window_columns,
)
from tests.frames import is_jit_compilable, create_df, collect_sorted

NEW_YEAR = datetime(2018, 1, 1, tzinfo=timezone.utc)
ROWS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "cold", None]),
        st.none() | st.integers(-20, 20),
        st.sampled_from([None, "", "a", "ｚ", "\U0001f600"]),
    ),
    min_size=25,
    max_size=50,
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    rows=ROWS_STRATEGY, is_descending=st.booleans(), keys=st.sampled_from([["key"], []])
)
def test_sliced_window_matches_native_window_when_offset_exceeds_slice_size(
    spark, at_scale, monkeypatch, rows, is_descending, keys
):
    monkeypatch.setattr(skew, "SAMPLES_PER_SLICE", 2)
    df = create_df(spark, rows, key="string", number="int", text="string")
    sort_keys = [SortKey("number", is_descending), SortKey("text")]
    number_col = col("number")
    actual_df = with_window_columns(
        df,
        keys,
        sort_keys,
        {
            "back": lag("text", 5),
            "ahead": lead("number", 3),
            "earlier": preceding(F.sum, lit(1)),
            "least": running_aggregate(F.min, number_col),
            "total": group_aggregate(F.sum, number_col),
        },
    )

    window = Window.partitionBy(*keys).orderBy(*(key.forwards() for key in sort_keys))
    frame_start = Window.unboundedPreceding
    expected_df = df.select(
        "*",
        F.lag("text", 5).over(window),
        F.lead("number", 3).over(window),
        F.sum(lit(1)).over(window.rowsBetween(frame_start, -1)),
        F.min(number_col).over(window.rowsBetween(frame_start, 0)),
        F.sum(number_col).over(
            window.rowsBetween(frame_start, Window.unboundedFollowing)
        ),
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


@pytest.mark.parametrize(
    "hot_time", ["id", "0"], ids=["distinct rows", "copies of one row"]
)
def test_hot_key_is_split_into_small_slices(spark, at_scale, hot_time):
    num_rows = 30_000
    df = spark.range(num_rows).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key",
        f"if(id % 3 = 0, {hot_time}, id) AS time",
    )
    slice_sizes_df = (
        slice_hot_groups(df, ["key"], ["time"]).rows.groupBy("key", SLICE).count()
    )
    max_slice_size, total_rows = slice_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert total_rows == num_rows
    assert max_slice_size < num_rows / 16


def test_balanced_groups_are_not_sliced(spark, at_scale):
    df = spark.range(30_000).selectExpr("id % 1000 AS key", "id")
    assert slice_hot_groups(df, ["key"], ["id"]) is None


@pytest.mark.parametrize(
    ("kind", "ascending"),
    [
        (
            "double",
            [float("-inf"), *(n / 7 for n in range(-99, 99)), *[float("inf")] * 40],
        ),
        ("bigint", [2**63 - 200 + n for n in range(200)]),
        ("timestamp", [NEW_YEAR + timedelta(microseconds=n) for n in range(200)]),
    ],
)
def test_slice_boundaries_preserve_full_precision(spark, at_scale, kind, ascending):
    df = create_df(
        spark, enumerate(ascending), expected="bigint", value=kind
    ).repartition(3)
    numbered_df = with_row_number(df, [], ["value", "expected"], "position")
    assert numbered_df.filter("position = expected").count() == len(ascending)


def test_row_number_breaks_ties_and_sorts_nulls_last(spark):
    df = create_df(spark, [(1, 5), (2, 5), (3, None), (4, 1)], id="int", value="int")
    for sort_key, expected in (
        ("value", [1, 2, 3, 0]),
        (descending("value"), [0, 1, 3, 2]),
    ):
        ranked_df = with_row_number(df, [], [sort_key, "id"], "rank")
        assert [rank for _, rank in collect_sorted(ranked_df, "id", "rank")] == expected


def test_window_columns_reject_existing_column_names(spark):
    with pytest.raises(ValueError, match="id"):
        with_window_columns(spark.range(3), [], ["id"], {"id": lag("id")})


def test_slice_lookup_is_jit_compilable_with_thousands_of_boundaries(spark, at_scale):
    df = spark.range(200_000).selectExpr(
        "id % 2 AS key", "id / 3 AS a", "string(id) AS b", "id"
    )
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "8192")
    try:
        sliced_df = slice_hot_groups(df, ["key"], [descending("a"), "b", "id"]).rows
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)

    slice_ids_df = sliced_df.select(SLICE).distinct()
    assert len(slice_ids_df.collect()) > 5_000
    assert is_jit_compilable(slice_ids_df)
