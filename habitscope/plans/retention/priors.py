"""Target encoding: fit per-category retention priors and average them per user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, count, get, lit, when

from habitscope.functions import times
from habitscope.functions.columns import alias_columns
from habitscope.functions.numbers import row_mean
from habitscope.functions.text import MISSING_MARKER
from habitscope.learning.splits import FOLD, assign_hash_fold
from habitscope.operators.combine import union_train_test
from habitscope.operators.joins import LookupTable
from habitscope.operators.reshape import to_long
from habitscope.plans.retention.events import LABEL, USER, is_labelled

# Maps each lookup to the feature that holds its mean over a user's events.
PRIOR_FEATURES = {
    "installation_channel": "install_keep_proba_mean",
    "action_hour": "action_hour_keep_proba_mean",
    "action_day": "action_day_keep_proba_mean",
    "classification": "class_keep_proba_mean",
    "education": "education_keep_proba_mean",
    "age": "age_keep_proba_mean",
}
CALENDAR_LOOKUPS = {"action_hour": times.hour, "action_day": times.day}
LOOKUP_KEYS = ("lookup_name", "category")


def lookup_category(lookup_name: str) -> Column:
    """Return an event's string join key for the given lookup."""
    if lookup_name in CALENDAR_LOOKUPS:
        return CALENDAR_LOOKUPS[lookup_name](col("action_time")).cast("string")
    return coalesce(lookup_name, lit(MISSING_MARKER))


def with_prior(
    events: DataFrame, priors: LookupTable, lookup_name: str, output_col: str
) -> DataFrame:
    """Add one lookup's `keep_proba` as `output_col`, with null for unmatched rows."""
    lookup = priors.part(
        col("lookup_name") == lookup_name, "category", **{output_col: col("keep_proba")}
    )
    keyed_df = events.withColumn("category", lookup_category(lookup_name))
    return lookup.attach_to(keyed_df, ["category"]).drop("category")


def with_priors(events: DataFrame, priors: LookupTable) -> DataFrame:
    """Add all six priors to each event, using the column names in `PRIOR_FEATURES`."""
    for lookup_name, feature in PRIOR_FEATURES.items():
        events = with_prior(events, priors, lookup_name, feature)
    return events


def fit_priors(events: DataFrame) -> DataFrame:
    """Compute the labelled event count and mean label per category for each of the six lookups."""
    aggs = {"event_count": count("*"), "keep_proba": avg(LABEL)}
    return (
        _unpivot_labelled_categories(events)
        .groupBy(*LOOKUP_KEYS)
        .agg(*alias_columns(aggs))
    )


def cross_fitted_priors(
    train_events: DataFrame, test_events: DataFrame, folds: int, seed: int
) -> DataFrame:
    """Compute out-of-fold priors per user to avoid target leakage.

    Training users get priors fitted on the other folds; test users get the mean across all folds.
    All folds are fitted in a single pass by storing an array of per-fold values for each category.
    """
    fold = assign_hash_fold(USER, folds, seed)
    train_events = train_events.withColumn(FOLD, fold)
    out_of_fold_means = [avg(when(col(FOLD) != k, col(LABEL))) for k in range(folds)]
    by_category = _unpivot_labelled_categories(train_events, FOLD).groupBy(*LOOKUP_KEYS)
    priors = LookupTable.of(
        by_category.agg(array(*out_of_fold_means).alias("keep_proba"))
    )

    features = PRIOR_FEATURES.values()
    train_aggs = {name: avg(get(name, col(FOLD))) for name in features}
    test_aggs = {
        name: row_mean([avg(get(name, k)) for k in range(folds)]) for name in features
    }
    return union_train_test(
        with_priors(train_events, priors)
        .groupBy(USER, FOLD)
        .agg(*alias_columns(train_aggs)),
        with_priors(test_events, priors).groupBy(USER).agg(*alias_columns(test_aggs)),
    )


def _unpivot_labelled_categories(events: DataFrame, *id_cols: str) -> DataFrame:
    categories = {name: lookup_category(name) for name in PRIOR_FEATURES}
    return to_long(
        events.filter(is_labelled()), [LABEL, *id_cols], categories, *LOOKUP_KEYS
    )
