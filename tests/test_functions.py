from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.sql.functions import array, col, lit

from habitscope.functions import numbers, text, times
from habitscope.functions.flags import bin_index, flag, scoped_flag
from habitscope.functions.statistics import circular_mean, sample_skewness
from tests.frames import apply_column_function, create_df, collect_sorted


def test_integer_parsing_accepts_only_optional_minus_and_ascii_digits(spark):
    invalid = ["+1", " 1", "1\n", "1.0", "1e2", "１", "-", "", None, "32768"]
    parsed = apply_column_function(
        spark, numbers.parse_flag, ["1", "007", "-32768", *invalid], "string"
    )
    assert parsed == [1, 7, -32768] + [None] * len(invalid)


def test_decimals_need_digits_on_both_sides_and_must_be_finite(spark):
    invalid = [".5", "5.", "NaN", "Infinity", "1d", "9" * 400]
    valid = ["-1.25", "0." + "0" * 400]
    parsed = apply_column_function(
        spark, numbers.parse_decimal, [*valid, *invalid], "string"
    )
    assert parsed == [-1.25, 0.0] + [None] * len(invalid)


def test_ratio_rounds_half_to_even_and_is_null_for_zero_denominator(spark):
    df = create_df(spark, [(1, 16), (3, 16), (1, 0), (None, 2)], a="int", b="int")
    ratios_df = df.select(numbers.ratio(col("a"), col("b")))
    assert collect_sorted(ratios_df) == [(0.062,), (0.188,), (None,), (None,)]


def test_row_functions_skip_nulls_and_break_ties_by_first_column(spark):
    df = create_df(
        spark, [(None, 2, 5), (3, 3, 0), (None, None, None)], a="int", b="int", c="int"
    )
    columns = [col(name) for name in df.columns]
    result_df = df.select(
        *(
            f(columns)
            for f in (numbers.row_argmax, numbers.row_argmin, numbers.row_mean)
        )
    )
    assert collect_sorted(result_df) == [(0, 2, 2.0), (2, 1, 3.5), (None, None, None)]


def test_calendar_parts_use_utc_before_and_after_epoch(spark):
    seconds = [0, -1, -86_401, 951_782_400, 1_541_030_399, 1_541_030_400]
    parts = apply_column_function(
        spark, lambda s: array(*times.calendar_parts(s).values()), seconds, "bigint"
    )
    datetimes = [datetime(1970, 1, 1) + timedelta(seconds=s) for s in seconds]
    assert parts == [
        [dt.month, dt.day, dt.weekday(), dt.hour, dt.minute, dt.second]
        for dt in datetimes
    ]


def test_milliseconds_are_floored_exactly(spark):
    milliseconds = [999, -1, -1000, -1001, 2**63 - 1, -(2**63)]
    assert apply_column_function(
        spark, times.whole_seconds, milliseconds, "bigint"
    ) == [value // 1000 for value in milliseconds]


def test_out_of_range_timestamps_convert_to_null(spark):
    for convert in (times.to_date, times.to_instant):
        assert apply_column_function(
            spark, convert, [2**62, -(2**62)], "bigint"
        ) == [None, None]


def test_days_to_anchor_handles_month_boundaries(spark):
    october_30 = 1_540_900_000
    september_30 = 1_538_300_000
    days_to_anchor = partial(times.days_to_anchor, anchor=date(2018, 10, 31))
    assert apply_column_function(
        spark, days_to_anchor, [october_30, september_30], "bigint"
    ) == [1, 31]


def test_flags(spark):
    values = [1, 5, 9, None]
    assert apply_column_function(spark, lambda v: flag(v > 3), values, "int") == [
        0,
        1,
        1,
        0,
    ]
    assert apply_column_function(
        spark, lambda v: scoped_flag(v > 3, v < 9), values, "int"
    ) == [0, 1, None, None]


@pytest.mark.parametrize(
    ("edges", "expected"),
    [((1, 2, 3), [None, 0, 1, 2, 3]), ((2, 2, 2), [None, 0, 0, 3, 3])],
)
def test_bins_include_their_upper_edge(spark, edges, expected):
    bins = apply_column_function(
        spark, lambda v: bin_index(v, [lit(e) for e in edges]), range(5), "int"
    )
    assert bins == expected


def test_split_tags_drops_empty_strings(spark):
    tags = apply_column_function(
        spark, text.split_tags, ["a$b$", "$a$b", "a$$b", "$", None], "string"
    )
    assert tags == [["a", "b"]] * 3 + [[], None]


def test_count_occurrences_uses_literal_non_overlapping_matches(spark):
    counts = apply_column_function(
        spark, lambda t: text.count_occurrences(t, "a.a"), ["a.a.a.a", "aba"], "string"
    )
    assert counts == [2, 0]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1.0, 2.0, 4.0, 10.0], pytest.approx(1.469335)),
        ([1.0, 2.0], None),
        ([0.1] * 7, None),
    ],
)
def test_skewness_is_bias_corrected(spark, values, expected):
    assert apply_column_function(spark, sample_skewness, values, "double") == [expected]


@pytest.mark.parametrize(
    ("hours", "expected"),
    [
        ((23, 1), math.pi),
        ((12,), 0.0),
        ((6,), -math.pi / 2),
        ((3,), 1.25 * math.pi),
        ((3, 15), None),
    ],
)
def test_circular_mean_wraps_around_midnight(spark, hours, expected):
    seconds = [hour * times.SECONDS_PER_HOUR for hour in hours]
    angle = apply_column_function(
        spark,
        lambda s: circular_mean(times.hour_angle(s))["mean_angle"],
        seconds,
        "bigint",
    )
    assert angle == [pytest.approx(expected)]
