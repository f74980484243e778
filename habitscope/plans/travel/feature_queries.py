"""Per-traveller queries for individual feature blocks and the full feature table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from habitscope.plans.travel import features
from habitscope.plans.travel.travellers import TravellerFeatureBuilder
from habitscope.sources.tables import read_table
from habitscope.storage import new_shared_path


def propensity_features(
    spark: SparkSession, data_dir: str, suffix_store: str | None = None
) -> DataFrame:
    """Return the origin, label and all 166 features for every training and test user."""
    table_reader = partial(read_table, spark, data_dir)
    return features.build_traveller_features(table_reader, suffix_store=suffix_store)


def traveller_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin, label, encoded profile and externally supplied features."""
    return _block(spark, data_dir, features.spine)


def traveller_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order history's size, time span and order id anomalies."""
    return _block(spark, data_dir, features.order_stats)


def traveller_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders for five selected countries and four continents."""
    return _block(spark, data_dir, features.destinations)


def traveller_comment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ratings, and reviews with no matching order in the order history."""
    return _block(spark, data_dir, features.comment_stats)


def traveller_trailing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count booking steps in six lookback windows ending at the last event."""
    return _block(spark, data_dir, features.trailing_counts)


def traveller_type_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics of the time gaps before and after booking steps and non-premium orders."""
    return _block(spark, data_dir, features.type_timing)


def traveller_type_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time offsets between booking steps at their first and last occurrences."""
    return _block(spark, data_dir, features.type_offsets)


def traveller_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event type's share of the user's activity."""
    return _block(spark, data_dir, features.type_share)


def traveller_type_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from the last event of each type to the user's last event overall."""
    return _block(spark, data_dir, features.type_recency)


def traveller_last_event_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dwell time and gap for the latest event of each early event type."""
    return _block(spark, data_dir, features.last_event_timing)


def traveller_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity time span and volume, with calendar encodings of the last event."""
    return _block(spark, data_dir, features.activity_span)


def traveller_same_period_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate past orders that match the last event on a calendar field."""
    return _block(spark, data_dir, features.same_period_orders)


def traveller_suffix_rates(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute type 8 conversion rates for each user's event suffix. Reruns load them from `store`."""
    table_reader = partial(read_table, spark, data_dir)
    store = store or new_shared_path(spark, "suffix-rates")
    return features.build_traveller_features(
        table_reader, [features.suffix_rates], store
    )


def dwell_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lower and upper quartiles of dwell time and gap for each booking step."""
    return _block(spark, data_dir, features.dwell_quartiles)


def transition_counts(
    spark: SparkSession,
    data_dir: str,
    source: int = 7,
    target: int = 6,
    dwell_limit: int = 1000,
) -> DataFrame:
    """Count event type transitions within `dwell_limit`, by default back one booking step."""
    block = partial(
        features.transitions, source=source, target=target, dwell_limit=dwell_limit
    )
    return _block(spark, data_dir, block)


def _block(
    spark: SparkSession,
    data_dir: str,
    block: Callable[[TravellerFeatureBuilder], features.Block],
) -> DataFrame:
    return features.build_traveller_features(
        partial(read_table, spark, data_dir), [block]
    )
