"""Union DataFrames by column name, and combine or split train and test sets."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

ORIGIN = "origin"
TRAIN = "train"
TEST = "test"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_distinct(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name and deduplicate the rows."""
    return union_by_name(dfs).distinct()


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test sets for shared processing, tagging each row with its origin."""
    splits = {TRAIN: train_df, TEST: test_df}
    return union_by_name(
        df.select(lit(origin).alias(ORIGIN), "*") for origin, df in splits.items()
    )


def split_train_test(df: DataFrame, label_col: str) -> tuple[DataFrame, DataFrame]:
    """Split a `union_train_test` result into (train, test), dropping the label from test."""
    train_df = df.filter(col(ORIGIN) == TRAIN).drop(ORIGIN)
    return train_df, df.filter(col(ORIGIN) == TEST).drop(ORIGIN, label_col)
