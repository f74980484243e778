"""Test encoding, reshape, cleaning, combine and sequence operators against hand-computed values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from habitscope.operators import reshape, sequences
from habitscope.operators.cleaning import (
    drop_constant_columns,
    cast_numeric_columns,
    profile_columns,
    replace_with_group_mode,
)
from habitscope.operators.combine import split_train_test, union_train_test
from habitscope.operators.encoding import CategoryDictionary
from habitscope.operators.feature_table import merge_blocks
from habitscope.operators.ordering import descending, sort_rows
from habitscope.operators.sequences import (
    suffix_transition_rates,
    concat_text_chunks,
    with_sequence_columns,
)
from tests.frames import create_df, collect_sorted


def test_encoding_orders_strings_by_code_point_and_numbers_by_value(spark):
    df = create_df(
        spark,
        [(0, "9", 9), (1, "10", 10), (2, None, None)],
        id="int",
        text="string",
        n="int",
    )
    encoded_df = CategoryDictionary.fit(df, ["text", "n"]).encode(df, ["text", "n"])
    assert collect_sorted(encoded_df) == [(0, 1, 0), (1, 0, 1), (2, 2, 2)]


def test_saved_dictionary_encodes_unseen_values_as_missing(spark, tmp_path):
    path = str(tmp_path / "codes")
    fitted = CategoryDictionary.fit(
        create_df(spark, zip("bab"), text="string"), ["text"], path
    )
    assert collect_sorted(fitted.table) == [
        ("text", 0, "a", 1),
        ("text", 1, "b", 2),
        ("text", 2, None, 0),
    ]

    loaded = CategoryDictionary.load(spark, path)
    assert collect_sorted(
        loaded.encode(create_df(spark, zip("bz"), text="string"), ["text"])
    ) == [(1,), (2,)]
    with pytest.raises(ValueError, match="id"):
        loaded.encode(spark.range(1), ["id"])


def test_encoding_rejects_codes_that_overflow_target_type(spark):
    df = spark.range(40_000)
    dictionary = CategoryDictionary.fit(df, ["id"])
    assert dictionary.encode(df, ["id"]).agg(F.max("id")).first()[0] == 39_999
    with pytest.raises(ValueError, match="too many categories"):
        dictionary.encode(df, ["id"], "smallint")


@pytest.mark.parametrize("size", [1, 3, 100])
def test_pattern_spanning_chunks_is_counted_once(spark, size):
    text = "15678567856785671011567"
    rows = [
        (1, offset, text[offset : offset + size])
        for offset in range(0, len(text), size)
    ]
    chunks_df = create_df(spark, rows, key="int", piece="int", text="string")
    summary_df = sequences.summarize_text_chunks(chunks_df, ["key"], 8, "5678")
    assert collect_sorted(summary_df) == [(1, text, text[-8:], 3)]
    with pytest.raises(ValueError, match="overlap"):
        sequences.summarize_text_chunks(chunks_df, ["key"], 8, "565")


def test_one_hot_infers_categories_by_default(spark):
    df = create_df(spark, [(0, "b"), (1, "a.x"), (2, None)], id="int", kind="string")
    encoded_df = reshape.one_hot(df, "kind")
    assert encoded_df.columns == ["id", "kind_a.x", "kind_b"]
    assert collect_sorted(encoded_df) == [(0, 0, 1), (1, 1, 0), (2, 0, 0)]


def test_one_hot_rejects_high_cardinality_column(spark, monkeypatch):
    monkeypatch.setattr(reshape, "MAX_COLUMN_VALUES", 3)
    with pytest.raises(ValueError, match="over 3"):
        reshape.one_hot(spark.range(4), "id")


def test_drops_same_constant_columns_with_and_without_profile(spark):
    schema = dict.fromkeys(["varied", "same", "absent", "gappy"], "int")
    df = create_df(spark, [(1, 5, None, 5), (2, 5, None, None)], **schema)
    assert drop_constant_columns(df).columns == ["varied", "gappy"]
    assert drop_constant_columns(df, profile_columns(df)).columns == ["varied", "gappy"]


def test_numeric_cast_returns_null_on_overflow(spark):
    df = create_df(spark, zip([5, 40_000]), value="bigint")
    assert collect_sorted(cast_numeric_columns(df, {"value": "smallint"})) == [
        (5,),
        (None,),
    ]


def test_group_mode_breaks_ties_by_smallest_value_and_can_be_null(spark):
    rows = [(1, 2), (1, 1), (1, None), (2, None), (2, None), (2, 4)]
    result_df = replace_with_group_mode(
        create_df(spark, rows, key="int", value="int"), ["key"], "value"
    )
    assert collect_sorted(result_df) == [(1, 1)] * 3 + [(2, None)] * 3


def test_train_test_union_and_split_round_trip_with_null_labels(spark):
    train_df = create_df(spark, [(1, 1), (2, None)], key="int", label="int")
    test_df = create_df(spark, [(1,)], key="int")
    splits = split_train_test(union_train_test(train_df, test_df), "label")
    assert [collect_sorted(df) for df in splits] == [
        collect_sorted(train_df),
        collect_sorted(test_df),
    ]


def test_nulls_sort_last_in_both_directions(spark):
    df = create_df(spark, zip([None, 1, 2]), value="int")
    assert [row.value for row in sort_rows(df, ["value"]).collect()] == [1, 2, None]
    assert [row.value for row in sort_rows(df, [descending("value")]).collect()] == [
        2,
        1,
        None,
    ]


def test_sequence_columns_are_partitioned_by_key(spark):
    events_df = create_df(
        spark,
        [("a", 10, 1), ("a", 30, 1), ("b", 100, 1)],
        key="string",
        t="int",
        kind="int",
    )
    sequence_df = with_sequence_columns(events_df, ["key"], "t", "kind")
    assert collect_sorted(sequence_df, "t", "gap", "dwell") == [
        (10, None, 20),
        (30, 20, None),
        (100, None, None),
    ]


def test_suffix_rates_match_whole_tokens_and_include_sequence_end(spark):
    tokens_by_key = {"a": [5, 8, 5], "b": [5, 8], "c": [1, 1], "d": [11, 8]}
    rows = [
        (key, t, token)
        for key, tokens in tokens_by_key.items()
        for t, token in enumerate(tokens)
    ]
    events_df = create_df(spark, rows, key="string", t="int", token="int")
    rates_df = suffix_transition_rates(
        with_sequence_columns(events_df, ["key"], "t", "token"),
        "key",
        target=8,
        longest=2,
    )
    assert rates_df.count() == 8
    assert collect_sorted(rates_df.filter("rate > 0")) == [
        ("a", 1, pytest.approx(2 / 3))
    ]


def test_long_text_is_concatenated_into_ordered_chunks(spark, at_scale, monkeypatch):
    monkeypatch.setattr(sequences, "PIECE_ROWS", 10)
    df = (
        spark.range(500)
        .selectExpr("1 AS key", "id", "string(id) AS text")
        .repartition(4)
    )
    chunks = collect_sorted(
        concat_text_chunks(df, ["key"], ["id"], col("text"), " "), "piece", "text"
    )
    assert len(chunks) >= 50
    assert " ".join(text for _, text in chunks) == " ".join(map(str, range(500)))


def test_merge_blocks_rejects_duplicate_feature_names(spark):
    with pytest.raises(ValueError, match="twice"):
        merge_blocks([{"twice": lit(1)}, {"twice": lit(2)}])
