"""Grouped evaluation metrics for scores and features against a binary label."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    floor,
    inline,
    lit,
    percentile_approx,
    posexplode_outer,
    signum,
    sort_array,
    spark_partition_id,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from habitscope.functions.columns import array_literal, alias_columns, null_to_zero
from habitscope.functions.flags import flag
from habitscope.functions.numbers import floor_divide
from habitscope.functions.statistics import has_multiple_values
from habitscope.learning.splits import FOLD
from habitscope.operators.joins import lookup_join
from habitscope.operators.quantiles import QUARTILES, group_quantiles
from habitscope.operators.reshape import to_long_with_placeholders, to_long
from habitscope.operators.windows import preceding, with_window_columns
from habitscope.storage import materialize

DECISION_THRESHOLD = 0.5
PARTITIONS_PER_GROUP = 256


def predicted_class(score: Column) -> Column:
    return flag(score > DECISION_THRESHOLD)


def evaluate_scores(
    df: DataFrame, score: str, label: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute class counts, the exact `auc` and the `accuracy` of `predicted_class` per group.

    AUC is the fraction of positive-negative pairs where the positive scores higher, with ties
    counting half; null if a class is absent. To avoid a pairwise join, rows are aggregated by score
    and a partitioned cumulative sum counts the negatives below each score. Rows without a score or
    a 0/1 label are ignored.
    """
    outcome = when(col(score).isNotNull(), col(label))
    counts = df.withColumns({"_ones": flag(outcome == 1), "_zeros": flag(outcome == 0)})
    return _evaluate_counts(counts, score, group_cols)


def compute_exact_auc(
    df: DataFrame, scores: Mapping[str, Column], label: str
) -> DataFrame:
    """Return one row per named score, with its class counts and exact AUC."""
    long_df = to_long_with_placeholders(
        df, [label], _as_doubles(scores), "score_name", "score"
    )
    return evaluate_scores(long_df, "score", label, ["score_name"]).drop("accuracy")


def compute_approx_auc(
    df: DataFrame, scores: Mapping[str, Column], label: str, max_error: float = 0.004
) -> DataFrame:
    """Approximate `compute_exact_auc` to within `max_error` without shuffling the input rows.

    Within each group of input partitions, each class is summarized by evenly spaced quantiles
    weighted by row count, and the exact AUC is computed over those. For each class, the quantile
    spacing and the sketch's rank error each contribute at most a quarter of `max_error`.
    """
    num_quantiles = round(2 / max_error)
    probabilities = array_literal(
        [(i + 0.5) / num_quantiles for i in range(num_quantiles)], "double"
    )
    long_df = to_long_with_placeholders(
        df, [label], _as_doubles(scores), "score_name", "score"
    )
    # Group the partitions so that no single task has to merge the sketches from all of them.
    bucketed_df = long_df.withColumn(
        "_bundle", floor(spark_partition_id() / PARTITIONS_PER_GROUP)
    )
    summaries = bucketed_df.groupBy("score_name", label, "_bundle").agg(
        count("score").alias("_rows"),
        percentile_approx("score", probabilities, 2 * num_quantiles).alias("_points"),
    )
    quantiles_df = summaries.select(
        "*", posexplode_outer("_points").alias("_index", "score")
    )

    def count_rows_before(index: Column) -> Column:
        return floor_divide(col("_rows") * index + num_quantiles // 2, num_quantiles)

    weight = null_to_zero(
        count_rows_before(col("_index") + 1) - count_rows_before(col("_index"))
    )
    counts = {
        "_ones": weight * flag(col(label) == 1),
        "_zeros": weight * flag(col(label) == 0),
    }
    return _evaluate_counts(
        quantiles_df.withColumns(counts), "score", ["score_name"]
    ).drop("accuracy")


def evaluate_folds(df: DataFrame, score: str, label: str) -> DataFrame:
    """Return the size, AUC and accuracy of each fold with scored rows, plus unweighted means."""
    user_count = (col("positives") + col("negatives")).alias("user_count")
    folds = evaluate_scores(df, score, label, [FOLD]).select(
        FOLD, user_count, "auc", "accuracy"
    )
    report = folds.filter(col("user_count") > 0).agg(
        sort_array(collect_list(struct("*"))).alias("_folds"),
        avg("auc").alias("mean_auc"),
        avg("accuracy").alias("mean_accuracy"),
    )
    return report.select(inline("_folds"), "mean_auc", "mean_accuracy")


def label_correlations(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Return each feature's non-null count, class means and Pearson correlation with the label."""
    values = _as_doubles({name: col(name) for name in features})
    long_df = to_long_with_placeholders(df, [label], values, "feature_name", "value")
    value = col("value")
    outcome = when(value.isNotNull(), col(label))
    pearson = try_divide(
        covar_pop(value, outcome), stddev_pop(value) * stddev_pop(outcome)
    )
    clipped = when(F.abs(pearson) > 1, signum(pearson)).otherwise(pearson)
    metrics = {
        "user_count": count(value),
        "mean_kept": avg(when(outcome == 1, value)),
        "mean_lost": avg(when(outcome == 0, value)),
        "correlation": when(
            has_multiple_values(value) & has_multiple_values(outcome), clipped
        ),
    }
    return long_df.groupBy("feature_name").agg(*alias_columns(metrics))


def label_rates_by_bin(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Return the value range, row count and positive rate per feature and exact quartile bin.

    Values are rounded to nine decimals so that floating-point error does not split equal values
    across bins. `bin_no` is the number of quartiles below the value, or -1 for null. Pass a
    materialized DataFrame, because it is scanned twice.
    """
    values = _as_doubles({name: col(name) for name in features})
    long_df = to_long(df, [label], values, "feature_name", "value")
    long_df = long_df.withColumn("value", F.round("value", 9))
    edges = {f"q{number}": p for number, p in enumerate(QUARTILES, 1)}
    binned_df = lookup_join(
        long_df,
        group_quantiles(long_df, ["feature_name"], "value", edges),
        ["feature_name"],
    )
    edges_below = sum((col(edge) < col("value")).cast("int") for edge in edges)
    metrics = {
        "min_value": F.min("value"),
        "max_value": F.max("value"),
        "user_count": count("*"),
        "kept_count": count_if(col(label) == 1),
        "keep_proba": avg(label),
    }
    bin_no = coalesce(edges_below, lit(-1)).alias("bin_no")
    return binned_df.groupBy("feature_name", bin_no).agg(*alias_columns(metrics))


def _evaluate_counts(
    counts: DataFrame, score: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the `evaluate_scores` metrics from per-score class counts (`_ones` and `_zeros`)."""
    score_counts = counts.groupBy(*group_cols, score).agg(
        *(F.sum(n).alias(n) for n in ("_ones", "_zeros"))
    )
    positives = col("_ones")
    negatives = col("_zeros")
    negatives_below = {"_below": preceding(F.sum, negatives)}
    ranked_df = with_window_columns(
        materialize(score_counts), group_cols, [score], negatives_below
    )

    u_statistic = F.sum(positives * (null_to_zero("_below") + negatives / 2))
    correct = F.sum(
        when(predicted_class(col(score)) == 1, positives).otherwise(negatives)
    )
    metrics = {
        "positives": null_to_zero(F.sum(positives)),
        "negatives": null_to_zero(F.sum(negatives)),
        "auc": try_divide(
            u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
        ),
        "accuracy": try_divide(correct, F.sum(positives + negatives)),
    }
    return ranked_df.groupBy(*group_cols).agg(*alias_columns(metrics))


def _as_doubles(columns: Mapping[str, Column]) -> dict[str, Column]:
    return {name: column.cast("double") for name, column in columns.items()}
