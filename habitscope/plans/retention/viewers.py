"""Shared aggregations over a video log, used to build viewer features.

Each uses fixed-size aggregation state or a sliced window, so a skewed user id shared by many
devices is distributed across the cluster like any other rows.

Only the `events` aggregation reads the log directly. The others read one of two narrow, parsed
projections: view metrics (`_viewings`), with the video columns, or profile inputs (`_habits`), with
the category columns. These contain few duplicate rows, so they are materialized without
pre-aggregation, and each aggregation groups by its own key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, lit

from habitscope.functions.columns import passthrough_columns
from habitscope.functions.statistics import count_or_null, weighted_mean
from habitscope.functions.text import split_tags
from habitscope.operators.encoding import CategoryDictionary
from habitscope.operators.feature_table import (
    SharedAggregation,
    SideTable,
    build_feature_table,
)
from habitscope.operators.joins import LookupTable, lookup_join
from habitscope.operators.reshape import to_long
from habitscope.operators.sequences import with_gaps
from habitscope.plans.retention.events import (
    TIME,
    USER,
    is_played,
    parse_log_fields,
    with_derived_fields,
)
from habitscope.plans.retention.items import (
    creator_popularity,
    compute_video_stats,
    select_view_metrics,
)
from habitscope.plans.retention.priors import with_priors
from habitscope.plans.retention.profiles import (
    select_profile_inputs,
    build_viewer_profiles,
    with_cohort_means,
)
from habitscope.session import compute_once
from habitscope.storage import materialize

# The last day that the logs cover; retention is measured on the day after.
ANCHOR_DATE = date(2018, 10, 31)

DEMOGRAPHICS = ("gender", "age", "education")
ENCODED_COLUMNS = (*DEMOGRAPHICS, "recommended_type")


class ViewerFeatureBuilder:
    """Collects the per-user aggregates requested by feature blocks and computes them together.

    A block calls `measure` on the shared aggregation it needs: `events`, `categories`, `variety`,
    `tags`, `creators` or `videos`. Each one's input is documented on the method that builds it.
    """

    def __init__(
        self,
        log: DataFrame,
        priors: DataFrame | None = None,
        dictionary: CategoryDictionary | None = None,
        anchor: date = ANCHOR_DATE,
    ) -> None:
        self.anchor = anchor
        self._fields = parse_log_fields(log)
        self._events = with_derived_fields(self._fields)
        self._priors = priors
        self._viewings = compute_once(self._needed_viewings)
        self._habits = compute_once(
            lambda: materialize(select_profile_inputs(self._events))
        )
        self._dictionary = compute_once(lambda: dictionary or self._fit_dictionary())
        self._user_priors = SideTable(USER, lambda required_cols: priors)
        self.events = SharedAggregation("events", USER, self._event_rows)
        self.categories = SharedAggregation("categories", USER, self._category_rows)
        self.variety = SharedAggregation("variety", USER, self._distinct_categories)
        self.tags = SharedAggregation("tags", USER, self._distinct_tags)
        self.creators = SharedAggregation("creators", USER, self._distinct_creators)
        self.videos = SharedAggregation("videos", USER, self._video_rows)
        self.profile = SideTable(USER, self._profiles)

    def event_count(self) -> Column:
        return self.events.measure(count("*"))

    def played_count(self) -> Column:
        return self.events.measure(count_or_null(col("played")))

    def distinct_count(self, column: str, played_only: bool = False) -> Column:
        """Count a category column's distinct values, including null. Return null instead of 0."""
        matches_column = col("column") == column
        return self.variety.measure(
            count_or_null(
                matches_column & col("played") if played_only else matches_column
            ),
            column,
        )

    def prior(self, name: str) -> Column:
        """Return a prior's mean over the user's events, or its value if priors are per user."""
        if self._priors is not None and USER in self._priors.columns:
            self.event_count()  # Ensure users without priors still get a row.
            return self._user_priors.column(name)
        return self.categories.measure(
            weighted_mean(col(name), col("events")), "priors"
        )

    def table(self, columns: Mapping[str, Column]) -> DataFrame:
        """Build a feature table with one row per user and the given columns."""
        # Every aggregation covers all users, so join the widest last to minimize copying.
        narrow_aggs = [
            self.tags,
            self.videos,
            self.creators,
            self.variety,
            self.categories,
        ]
        sources = [*narrow_aggs, self.profile, self.events, self._user_priors]
        return build_feature_table(self._events.sparkSession, USER, sources, columns)

    def _fit_dictionary(self) -> CategoryDictionary:
        return CategoryDictionary.fit(
            self._habits(), ENCODED_COLUMNS, events=col("events")
        )

    def _needed_viewings(self) -> DataFrame:
        """Select view metrics with the required columns, materialized if read more than once."""
        column_usage = {
            "vid": self.videos.is_used() or bool(self.creators.needs),
            "creator": self.creators.is_used(),
            "tag": self.tags.is_used(),
        }
        required_cols = [column for column, is_used in column_usage.items() if is_used]
        views_df = select_view_metrics(self._events, *required_cols)
        return (
            materialize(views_df)
            if column_usage["vid"] or len(required_cols) > 1
            else views_df
        )

    def _event_rows(self, gaps: Sequence[str]) -> DataFrame:
        """Return the events, with `gap` and `played_gap` in milliseconds if requested."""
        if not gaps:
            return self._events
        gap_filters = {"gap": lit(True), "played_gap": is_played()}
        # Deriving the other fields after the window keeps them out of its shuffle.
        gaps_df = with_gaps(
            self._fields, [USER], TIME, {name: gap_filters[name] for name in gaps}
        )
        return with_derived_fields(gaps_df)

    def _category_rows(self, required_inputs: Sequence[str]) -> DataFrame:
        """Return the profile inputs, enriched with 'priors' and 'feed_code' if requested."""
        df = self._habits()
        if "priors" in required_inputs:
            if self._priors is None:
                raise ValueError("The priors block needs a table of priors")
            df = with_priors(df, LookupTable.of(self._priors))
        if "feed_code" in required_inputs:
            df = self._dictionary().encode(df, ["recommended_type"])
        return df

    def _distinct_categories(self, columns: Sequence[str]) -> DataFrame:
        """Return one row per user, `column` and value, flagged if any of its events was played."""
        long_df = to_long(
            self._habits(),
            [USER, "played"],
            passthrough_columns(columns),
            "column",
            "value",
        )
        return long_df.groupBy(USER, "column", "value").agg(
            F.max("played").alias("played")
        )

    def _distinct_tags(self, required_cols: Sequence[str]) -> DataFrame:
        """Return one row per user and tag, with a null tag for untagged events."""
        tags = explode_outer(split_tags(col("tag"))).alias("tag")
        return self._viewings().select(USER, tags).distinct()

    def _distinct_creators(self, required_cols: Sequence[str]) -> DataFrame:
        """Return one row per user and creator (or null), with `whether_hot_creator` if requested."""
        df = self._viewings().select(USER, "creator", "played")
        if required_cols:
            popular_creators = creator_popularity(self._viewings()).filter(
                col("whether_hot_creator") == 1
            )
            df = lookup_join(
                df, popular_creators.select("creator", *required_cols), ["creator"]
            )
        return df.groupBy(USER, "creator", *required_cols).agg(
            F.max("played").alias("played")
        )

    def _video_rows(self, required_cols: Sequence[str]) -> DataFrame:
        """Return the views, joined to their video's `whether_hot_video` and `age_bin` if requested."""
        df = self._viewings()
        video_stats = compute_video_stats(
            df, "whether_hot_video" in required_cols, "age_bin" in required_cols
        )
        return lookup_join(
            df.select(USER, "vid", "events"),
            video_stats.select("vid", *required_cols),
            ["vid"],
        )

    def _profiles(self, required_cols: Sequence[str]) -> DataFrame:
        profiles = build_viewer_profiles(self._habits())
        if not set(required_cols) <= set(profiles.columns):
            profiles = with_cohort_means(materialize(profiles))
        cols_to_encode = [column for column in DEMOGRAPHICS if column in required_cols]
        return (
            self._dictionary().encode(profiles, cols_to_encode, "smallint")
            if cols_to_encode
            else profiles
        )
