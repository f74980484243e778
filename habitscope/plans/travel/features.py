"""The propensity feature table: one row per traveller, a label and 166 features in 13 blocks.

Undefined values default to 0 unless a block documents otherwise. An event's gap is the time since
the user's previous event, and its dwell is the time until their next event.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count_if,
    lit,
    max_by,
    sin,
    stddev_samp,
    try_divide,
    when,
)

from habitscope.functions import times
from habitscope.functions.columns import null_to_zero
from habitscope.operators.aggregates import AGGREGATES
from habitscope.operators.combine import ORIGIN
from habitscope.operators.feature_table import merge_blocks
from habitscope.plans.travel.timeline import (
    BOOKING_STEPS,
    ORDER_TYPE_OFFSET,
    TIME,
    TYPE,
    USER,
)
from habitscope.plans.travel.travellers import (
    LABEL,
    SUFFIX_FEATURES,
    TableReader,
    TravellerFeatureBuilder,
)

Block = dict[str, Column]

EVENT_TYPES = tuple(range(1, 12))
# Event types from opening the app to the second booking step.
EARLY_TYPES = tuple(range(1, 7))
ORDINARY_ORDER = ORDER_TYPE_OFFSET
PROFILE_COLUMNS = ("gender", "province", "age")
# Look-back horizons in seconds.
LOOKBACK_SECONDS = (600, 1800, 3600, 36_000, 100_000, 100_000_000)
# Sentinel duration, in seconds, for an event that never occurred.
NO_EVENT_SENTINEL = 100_000
ANGLE_DECIMALS = 12

# Destinations with a feature column, mapped to their values in the order history.
COUNTRIES = {
    "japan": "日本",
    "usa": "美国",
    "australia": "澳大利亚",
    "singapore": "新加坡",
    "thailand": "泰国",
}
CONTINENTS = {
    "asia": "亚洲",
    "europe": "欧洲",
    "oceania": "大洋洲",
    "north_america": "北美洲",
}


def spine(travellers: TravellerFeatureBuilder) -> Block:
    """Select the origin, label, encoded profile and external features (which keep their nulls)."""
    return {
        **{name: travellers.spine.column(name) for name in (ORIGIN, LABEL)},
        **{
            name: null_to_zero(travellers.profile.column(name))
            for name in PROFILE_COLUMNS
        },
        **{
            name: travellers.external.column(name)
            for name in travellers.external_features()
        },
    }


def order_stats(travellers: TravellerFeatureBuilder) -> Block:
    """Summarize the order history's size, time range and order ID anomalies."""
    measure = travellers.orders.measure
    order_id = col("orderid")
    is_id_decrease = order_id < col("previous_orderid")
    features = {
        "history_count": measure(F.count("*")),
        "first_order_time": measure(F.min("order_time")),
        "last_order_time": measure(F.max("order_time")),
        "order_type_sum": measure(F.sum("order_type")),
        "orderid_max": measure(F.max(order_id)),
        "orderid_drops": measure(count_if(is_id_decrease), "previous_orderid"),
        "id_ratio_std": measure(stddev_samp(try_divide(col(USER), order_id))),
    }
    return _fill_nulls_with_zero(features)


def destinations(
    travellers: TravellerFeatureBuilder,
    countries: Mapping[str, str] = COUNTRIES,
    continents: Mapping[str, str] = CONTINENTS,
) -> Block:
    """Count orders for each of the given countries and continents."""
    return {
        f"{name}_count": null_to_zero(
            travellers.orders.measure(count_if(col(column) == location))
        )
        for column, locations in (("country", countries), ("continent", continents))
        for name, location in locations.items()
    }


def comment_stats(travellers: TravellerFeatureBuilder) -> Block:
    """Summarize ratings and orphan reviews, whose orders are missing from the order history."""
    is_orphan = col("is_orphan")
    aggregates = {
        "rating_min": F.min("rating"),
        "rating_count": F.count("rating"),
        "orphan_count": count_if(is_orphan),
        "orphan_orderid_mean": avg(when(is_orphan, col("orderid"))),
    }
    features = {
        name: null_to_zero(travellers.comments.measure(agg))
        for name, agg in aggregates.items()
    }
    max_order_id = null_to_zero(travellers.orders.measure(F.max("orderid")))
    return {
        **features,
        "orphan_orderid_offset": features["orphan_orderid_mean"] - max_order_id,
    }


def trailing_counts(
    travellers: TravellerFeatureBuilder,
    types: Sequence[int] = BOOKING_STEPS,
    horizons: Sequence[int] = LOOKBACK_SECONDS,
) -> Block:
    """Count events of each type strictly within each look-back horizon of the user's last event."""
    features = {
        f"type_{event_type}_within_{horizon}": travellers.timeline.measure(
            count_if(_when_event_type(event_type, "before_last") < horizon),
            "before_last",
        )
        for horizon in horizons
        for event_type in types
    }
    return _fill_nulls_with_zero(features)


def type_timing(
    travellers: TravellerFeatureBuilder, types: Sequence[int] = BOOKING_STEPS
) -> Block:
    """Compute dwell and gap statistics for booking steps and ordinary orders."""
    features = {}
    for event_type in (*types, ORDINARY_ORDER):
        for metric in ("dwell", "gap"):
            for statistic in ("mean", "median", "max", "min", "std"):
                name = f"{metric}_{statistic}_{event_type}"
                if statistic != "median":
                    aggregate = AGGREGATES[statistic](
                        _when_event_type(event_type, metric)
                    )
                    features[name] = travellers.timeline.measure(aggregate, metric)
                elif event_type in types:
                    features[name] = travellers.quantile(metric, event_type, 0.5)
    for event_type in types:
        first_time, last_time = _time_bounds(travellers, event_type)
        features.update(
            {
                f"first_time_{event_type}": first_time,
                f"last_time_{event_type}": last_time,
            }
        )
    return _fill_nulls_with_zero(features)


def type_offsets(
    travellers: TravellerFeatureBuilder,
    pairs: Sequence[tuple[int, int]] = ((6, 5), (7, 5)),
) -> Block:
    """Compute time differences between pairs of event types at their last and first occurrences.

    The timestamp of a missing event type defaults to 0.
    """
    features = {}
    for later_type, earlier_type in pairs:
        later_first, later_last = _time_bounds(travellers, later_type)
        earlier_first, earlier_last = _time_bounds(travellers, earlier_type)
        last_diff = later_last - earlier_last
        first_diff = later_first - earlier_first
        features[f"last_diff_{later_type}_{earlier_type}"] = last_diff
        features[f"first_diff_{later_type}_{earlier_type}"] = first_diff
        features[f"diff_ratio_{later_type}_{earlier_type}"] = try_divide(
            last_diff, first_diff
        )
        features[f"diff_change_{later_type}_{earlier_type}"] = last_diff - first_diff
    return features


def type_share(
    travellers: TravellerFeatureBuilder, types: Sequence[int] = EVENT_TYPES
) -> Block:
    """Compute each event type's share of the user's events."""
    shares = {t: count_if(col(TYPE) == t) / F.count("*") for t in types}
    return {
        f"type_share_{t}": null_to_zero(travellers.timeline.measure(s))
        for t, s in shares.items()
    }


def type_recency(
    travellers: TravellerFeatureBuilder,
    types: Sequence[int] = EVENT_TYPES,
    contrasts: Sequence[tuple[int, int]] = ((5, 6), (1, 5), (1, 7)),
) -> Block:
    """Compute the seconds from the last event of each type to the user's last event.

    Missing event types default to `NO_EVENT_SENTINEL`.
    """
    recency = {}
    for event_type in types:
        elapsed = F.max(TIME) - F.max(_when_event_type(event_type, TIME))
        recency[event_type] = null_to_zero(
            travellers.timeline.measure(coalesce(elapsed, lit(NO_EVENT_SENTINEL)))
        )
    return {
        **{
            f"action_last_{event_type}": seconds
            for event_type, seconds in recency.items()
        },
        **{
            f"action_last_{left}_{right}": recency[left] - recency[right]
            for left, right in contrasts
        },
    }


def last_event_timing(
    travellers: TravellerFeatureBuilder, types: Sequence[int] = EARLY_TYPES
) -> Block:
    """Return the dwell and gap of the latest event of each type, defaulting to `NO_EVENT_SENTINEL`.

    For the last entry in `types`, also returns the ratio of its latest dwell to its mean dwell,
    or null if the mean is 0 or undefined. Despite its name, `last_type_long` is the mean dwell of
    all the user's events.
    """
    measure = travellers.timeline.measure
    features = {}
    for prefix, metric in (("action_long", "dwell"), ("action_gap", "gap")):
        for event_type in types:
            latest_value = coalesce(
                max_by(metric, _when_event_type(event_type, "seq_no")),
                lit(NO_EVENT_SENTINEL),
            )
            features[f"{prefix}_{event_type}"] = null_to_zero(
                measure(latest_value, metric, "seq_no")
            )
    dwell_col = f"action_long_{types[-1]}"
    mean_dwell = measure(avg(_when_event_type(types[-1], "dwell")), "dwell")
    features[f"{dwell_col}_rt"] = try_divide(features[dwell_col], mean_dwell)
    features["last_type_long"] = null_to_zero(measure(avg("dwell"), "dwell"))
    return features


def activity_span(travellers: TravellerFeatureBuilder) -> Block:
    """Compute the event time range and count, plus calendar and cyclic encodings of the last event."""
    aggregates = {
        "early_time": F.min(TIME),
        "last_time": F.max(TIME),
        "action_count": F.count("*"),
    }
    features = {
        name: null_to_zero(travellers.timeline.measure(agg))
        for name, agg in aggregates.items()
    }
    last_time = features["last_time"]
    features.update(
        {f"last_{name}": part for name, part in times.calendar_parts(last_time).items()}
    )
    cycles = {
        "tm_hour": (times.fractional_hour(last_time), times.hour_angle(last_time)),
        "tm_day": (times.fractional_day(last_time), times.day_angle(last_time)),
    }
    for name, (value, angle) in cycles.items():
        features[name] = value
        features[f"{name}_sin"] = F.round(sin(angle), ANGLE_DECIMALS)
        features[f"{name}_cos"] = F.round(cos(angle), ANGLE_DECIMALS)
    return features


def same_period_orders(travellers: TravellerFeatureBuilder) -> Block:
    """For each calendar field, count past orders that match the user's last event on that field."""
    last_event_parts = times.calendar_parts(col("last_time"))
    features = {
        f"same_{name}_orders": travellers.orders.measure(
            count_if(part == last_event_parts[name]), "last_time"
        )
        for name, part in times.calendar_parts(col("order_time")).items()
    }
    return _fill_nulls_with_zero(features)


def suffix_rates(travellers: TravellerFeatureBuilder) -> Block:
    """Return how often, across all users, type 8 follows the user's latest 1 to 8 event types."""
    return {
        name: null_to_zero(travellers.suffixes.column(name))
        for name in SUFFIX_FEATURES.values()
    }


def dwell_quartiles(
    travellers: TravellerFeatureBuilder, types: Sequence[int] = BOOKING_STEPS
) -> Block:
    """Compute the lower and upper quartiles of dwell and gap. Not in `STANDARD_BLOCKS`."""
    return {
        f"{metric}_q{percentile}_{event_type}": null_to_zero(
            travellers.quantile(metric, event_type, percentile / 100)
        )
        for event_type in types
        for metric in ("dwell", "gap")
        for percentile in (25, 75)
    }


def transitions(
    travellers: TravellerFeatureBuilder,
    source: int = 7,
    target: int = 6,
    dwell_limit: int = 1000,
) -> Block:
    """Count direct `source` to `target` transitions where the target's dwell is below `dwell_limit`.

    Not in `STANDARD_BLOCKS`.
    """
    is_transition = (col("previous_type") == source) & (
        _when_event_type(target, "dwell") < dwell_limit
    )
    count = travellers.timeline.measure(
        count_if(is_transition), "previous_type", "dwell"
    )
    return {"transition_count": null_to_zero(count)}


STANDARD_BLOCKS = (
    spine,
    order_stats,
    destinations,
    comment_stats,
    trailing_counts,
    type_timing,
    type_offsets,
    type_share,
    type_recency,
    last_event_timing,
    activity_span,
    same_period_orders,
    suffix_rates,
)


def build_traveller_features(
    read_table: TableReader,
    blocks: Sequence[Callable[[TravellerFeatureBuilder], Block]] = STANDARD_BLOCKS,
    suffix_store: str | None = None,
) -> DataFrame:
    """Build the feature table from the given blocks, with one row per user in order_future.

    Use `functools.partial` to change a block's types or horizons. If `suffix_store` is set, the
    suffix rates, which are the most expensive block, are persisted there and reused by later runs.
    """
    travellers = TravellerFeatureBuilder(read_table, suffix_store)
    return travellers.table(merge_blocks(block(travellers) for block in blocks))


def _when_event_type(event_type: int, column: str) -> Column:
    return when(col(TYPE) == event_type, col(column))


def _time_bounds(
    travellers: TravellerFeatureBuilder, event_type: int
) -> tuple[Column, Column]:
    measure = travellers.timeline.measure
    event_time = _when_event_type(event_type, TIME)
    return null_to_zero(measure(F.min(event_time))), null_to_zero(
        measure(F.max(event_time))
    )


def _fill_nulls_with_zero(features: Block) -> Block:
    return {name: null_to_zero(column) for name, column in features.items()}
