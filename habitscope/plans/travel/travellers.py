"""Shared aggregations and side tables used to build the traveller features."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from habitscope.operators.aggregates import Stat, group_stats
from habitscope.operators.combine import ORIGIN, TEST
from habitscope.operators.encoding import CategoryDictionary
from habitscope.operators.feature_table import (
    SharedAggregation,
    SideTable,
    build_feature_table,
)
from habitscope.operators.joins import lookup_join
from habitscope.operators.reshape import pivot_mean
from habitscope.operators.sequences import HISTORY_LENGTH, suffix_transition_rates
from habitscope.operators.windows import lag, with_window_columns
from habitscope.plans.travel.timeline import (
    TIME,
    TYPE,
    USER,
    merge_timeline,
    with_timeline_sequence_columns,
)
from habitscope.session import compute_once
from habitscope.sources.schemas import NON_FEATURE_COLUMNS
from habitscope.storage import is_stored, materialize, store_once

LABEL = "order_type"
# Placeholder label for the users to be scored.
UNLABELLED = -1
# Non-feature columns of the external table, including a copy of the label.
EXTERNAL_NON_FEATURE_COLUMNS = NON_FEATURE_COLUMNS["external_features"]

# Suffix transition rates: the target event type and the feature name for each suffix length.
SUFFIX_TARGET = 8
SUFFIX_FEATURES = {n: f"last_{n}_search_rt" for n in range(1, HISTORY_LENGTH + 1)}

# Reads an input table by name. Called only for tables that the selected blocks require.
TableReader = Callable[[str], DataFrame]


class TravellerFeatureBuilder:
    """Collects the per-traveller expressions that feature blocks request and computes them together.

    A block calls `measure` on the `timeline`, `orders` or `comments` aggregation, or `column` on
    the `spine`, `profile`, `external` or `suffixes` table. Timeline measures can request the
    columns from `with_sequence_columns` as optional inputs.
    """

    def __init__(
        self, table_reader: TableReader, suffix_store: str | None = None
    ) -> None:
        self._read = table_reader
        self._users = table_reader("order_future")
        self._spark = self._users.sparkSession
        self._suffix_store = suffix_store
        self._quantile_stats: dict[str, Stat] = {}
        self._type_filters: dict[int, Column] = {}
        self._steps = compute_once(self._build_steps)
        self._last_times: Callable[[], DataFrame] | None = None

        self.spine = SideTable(USER, self._labels)
        self.timeline = SharedAggregation(
            "timeline", USER, lambda required_columns: self._steps()
        )
        self.orders = SharedAggregation("orders", USER, self._order_rows)
        self.comments = SharedAggregation("comments", USER, self._comment_rows)
        self.profile = SideTable(USER, self._profiles)
        self.external = SideTable(
            USER, lambda columns: table_reader("external_features")
        )
        self.suffixes = SideTable(USER, self._suffix_rates)
        self._quantiles = SideTable(USER, self._quantile_table)

    def external_features(self) -> list[str]:
        columns = self._read("external_features").columns
        return [name for name in columns if name not in EXTERNAL_NON_FEATURE_COLUMNS]

    def quantile(self, metric: str, event_type: int, probability: float) -> Column:
        """Return a column for an exact quantile of 'gap' or 'dwell' over a user's events of one type."""
        name = f"_quantile_{len(self._quantile_stats)}"
        type_filter = self._type_filters.setdefault(event_type, col(TYPE) == event_type)
        self._quantile_stats[name] = Stat(
            "quantile", metric, name, type_filter, probability
        )
        return self._quantiles.column(name)

    def table(self, columns: Mapping[str, Column]) -> DataFrame:
        """Build a table of the given columns, with one row per training or test user."""
        # The spine determines the output rows, so include it even if no block requested it.
        self.spine.column(ORIGIN)
        if "last_time" in self.orders.needs:
            self._last_times = self.timeline.share(F.max(TIME), "last_time")
        sources = [
            self.spine,
            self.profile,
            self.external,
            self.comments,
            self._quantiles,
            self.suffixes,
            self.orders,
            self.timeline,
        ]
        return build_feature_table(self._spark, USER, sources, columns)

    def _events(self) -> DataFrame:
        return merge_timeline(self._read("travel_actions"), self._read("order_history"))

    def _labels(self, columns: Sequence[str]) -> DataFrame:
        label = when(col(ORIGIN) == TEST, UNLABELLED).otherwise(col(LABEL))
        return self._users.withColumn(LABEL, label)

    def _build_steps(self) -> DataFrame:
        """Add sequence columns to the timeline, sorting once for aggregates, quantiles and suffix rates."""
        consumer_columns = []
        if self.timeline.is_used():
            consumer_columns.append(self.timeline.needs)
        if self._quantiles.is_used():
            consumer_columns.append(
                {stat.value for stat in self._quantile_stats.values()}
            )
        if self.suffixes.is_used() and not self._has_stored_suffix_rates():
            consumer_columns.append({"history", "next_type"})
        events = with_timeline_sequence_columns(
            self._events(), sorted(set().union(*consumer_columns))
        )
        return materialize(events) if len(consumer_columns) > 1 else events

    def _quantile_table(self, columns: Sequence[str]) -> DataFrame:
        filtered_events = self._steps().filter(col(TYPE).isin(*self._type_filters))
        return group_stats(
            filtered_events, [USER], [self._quantile_stats[name] for name in columns]
        )

    def _order_rows(self, required_columns: Sequence[str]) -> DataFrame:
        """Read the orders, adding `previous_orderid` and the user's `last_time` if required."""
        orders = self._read("order_history")
        if "previous_orderid" in required_columns:
            lag_columns = {"previous_orderid": lag("orderid")}
            orders = with_window_columns(
                orders, [USER], ["order_time", "orderid"], lag_columns
            )
        if "last_time" in required_columns:
            orders = lookup_join(orders, self._last_times(), [USER])
        return orders

    def _comment_rows(self, required_columns: Sequence[str]) -> DataFrame:
        """Read the comments, flagging those with no match in the order history as `is_orphan`."""
        known_orders = self._read("order_history").select(
            "orderid", lit(True).alias("is_known")
        )
        comments = lookup_join(
            self._read("user_comments"), known_orders.distinct(), ["orderid"]
        )
        return comments.withColumn("is_orphan", isnull("is_known"))

    def _profiles(self, columns: Sequence[str]) -> DataFrame:
        profiles = self._read("user_profiles")
        return CategoryDictionary.fit(profiles, columns).encode(profiles, columns)

    def _has_stored_suffix_rates(self) -> bool:
        return self._suffix_store is not None and is_stored(
            self._spark, self._suffix_store
        )

    def _suffix_rates(self, columns: Sequence[str]) -> DataFrame:
        def compute_rates() -> DataFrame:
            rates = suffix_transition_rates(self._steps(), USER, SUFFIX_TARGET)
            rates_by_length = pivot_mean(
                rates, [USER], "length", "rate", list(SUFFIX_FEATURES)
            )
            return rates_by_length.toDF(USER, *SUFFIX_FEATURES.values())

        if self._suffix_store is None:
            return compute_rates()
        return store_once(self._spark, self._suffix_store, compute_rates)
