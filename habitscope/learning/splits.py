"""Hold-out splits and cross-validation folds.

Assignments depend only on a seed and the key, never on row order, so they are deterministic across
repartitioning, retries and reruns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    floor,
    lit,
    md5,
    substring,
    try_divide,
    when,
)

from habitscope.functions.columns import null_to_zero
from habitscope.operators.combine import TRAIN
from habitscope.operators.windows import group_aggregate, preceding, with_window_columns
from habitscope.storage import store_once

FOLD = "fold"
SPLIT = "split_name"
VALIDATION = "validation"

HASH_RANGE = 2**32


def seeded_hash(key_col: str, seed: int) -> Column:
    """Return the first eight hex digits of MD5('seed:key') as an integer, portable across tools."""
    digest = md5(concat(lit(f"{seed}:"), col(key_col).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def assign_holdout_split(
    key_col: str, seed: int, validation_fraction: float = 0.2
) -> Column:
    """Assign about `validation_fraction` of the keys to 'validation' and the rest to 'train'."""
    is_held_out = seeded_hash(key_col, seed) < validation_fraction * HASH_RANGE
    return when(is_held_out, VALIDATION).otherwise(TRAIN)


def load_or_create_holdout(
    spark: SparkSession,
    path: str,
    build_df: Callable[[], DataFrame],
    key_col: str,
    seed: int,
    validation_fraction: float = 0.2,
) -> DataFrame:
    """Load the hold-out split from `path`, first writing it, partitioned by `SPLIT`, if missing.

    Returns the rows with the `SPLIT` column. `build_df` is only called if the split must be built.
    """
    split_name = assign_holdout_split(key_col, seed, validation_fraction)
    return store_once(
        spark, path, lambda: build_df().withColumn(SPLIT, split_name), SPLIT
    )


def get_train_validation_sets(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation sets of a hold-out split."""
    return split_df.filter(col(SPLIT) == TRAIN), split_df.filter(
        col(SPLIT) == VALIDATION
    )


def assign_hash_fold(key_col: str, num_folds: int, seed: int) -> Column:
    """Assign a 0-based fold by hash. Needs no shuffle, but fold sizes are only roughly equal."""
    return (seeded_hash(key_col, seed) % num_folds).cast("int")


def with_contiguous_folds(
    df: DataFrame, key_col: str, num_folds: int, fold_col: str = FOLD
) -> DataFrame:
    """Add contiguous folds in key order. Sizes differ by at most one row, larger folds first."""
    return _with_balanced_folds(df, [], [key_col], num_folds, fold_col)


def with_stratified_folds(
    df: DataFrame,
    key_col: str,
    label_col: str,
    num_folds: int,
    seed: int,
    fold_col: str = FOLD,
) -> DataFrame:
    """Add stratified folds by splitting each label's rows evenly, in hash order."""
    hashed_df = df.withColumn("_hash", seeded_hash(key_col, seed))
    return _with_balanced_folds(
        hashed_df, [label_col], ["_hash", key_col], num_folds, fold_col
    ).drop("_hash")


def get_fold_splits(df: DataFrame, num_folds: int) -> list[tuple[DataFrame, DataFrame]]:
    """Return a (train, validation) pair per fold. Rows with a null fold are excluded from both."""
    return [
        (df.filter(col(FOLD) != k), df.filter(col(FOLD) == k)) for k in range(num_folds)
    ]


def _with_balanced_folds(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    num_folds: int,
    fold_col: str,
) -> DataFrame:
    counts = {
        "_earlier": preceding(F.sum, lit(1)),
        "_size": group_aggregate(F.sum, lit(1)),
    }
    position = null_to_zero("_earlier")
    group_size = col("_size")
    base_size = floor(group_size / num_folds)
    remainder = group_size % num_folds
    fold = when(position < remainder * (base_size + 1), position / (base_size + 1))
    fold = fold.otherwise(try_divide(position - remainder, base_size))
    numbered_df = with_window_columns(df, partition_cols, order_cols, counts)
    return numbered_df.withColumn(fold_col, floor(fold).cast("int")).drop(*counts)
