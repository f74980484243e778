"""Per-video statistics, updated incrementally one day of events at a time."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    pmod,
    row_number,
    try_divide,
    xxhash64,
)

from habitscope.functions import times
from habitscope.functions.columns import alias_columns
from habitscope.operators.combine import union_by_name
from habitscope.plans.retention.events import USER
from habitscope.sources.schemas import to_ddl
from habitscope.storage import (
    materialize,
    scratch_scope,
    list_stored_tables,
    write_attempt,
    write_table,
)
from habitscope.streaming.keyed_table import BUCKET, bucket_by_key, filter_matching_rows

# Every Nth merge writes a full snapshot of the totals; the others write only deltas.
SNAPSHOT_INTERVAL = 16

# Completion rates are summed in whole thousandths, so means do not depend on merge order.
_SUMS_SCHEMA = {"plays": "bigint", "completions": "bigint", "thousandths": "double"}
_VIEWS_SCHEMA = {
    "vid": "bigint",
    USER: "bigint",
    **_SUMS_SCHEMA,
    "viewers": "bigint",
    BUCKET: "int",
}
_TOTALS_SCHEMA = {
    "vid": "bigint",
    **_SUMS_SCHEMA,
    "viewers": "bigint",
    "days": "bigint",
}
_CHECKSUM_RANGE = 2**20


class _MergedDay(NamedTuple):
    """Metadata for a merged day: its row count and checksum, and its views and totals paths."""

    day: str
    signature: str
    viewings: str
    totals: str


class DailyVideoStats:
    """A stored per-video table into which days can be merged in any order.

    Daily (video, user) views are stored alongside the totals to support exact distinct viewer
    counts. Events from earlier days are never reread.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._folder = output_dir

    def merged_days(self) -> list[str]:
        """Return the merged days as ISO dates, in the order they were first merged."""
        return list(dict.fromkeys(merge.day for merge in self._merges()))

    def merge_days(self, events: DataFrame) -> list[str]:
        """Merge a batch of complete days of parsed events and return the days that changed.

        The batch is read once, then each day is committed separately. A redelivered day is skipped
        if unchanged, and replaces its previous version if it has late-arriving rows. The batch is
        rejected if a day is missing previously merged rows.
        """
        merges_by_day = {merge.day: merge for merge in self._merges()}
        with scratch_scope(self._spark):
            incoming_df = materialize(_aggregate_daily_views(events))
            signature_col = concat_ws("-", F.sum("plays"), F.sum("checksum"))
            changed_days = {
                day: signature
                for day, signature in sorted(
                    incoming_df.groupBy("day").agg(signature_col).collect()
                )
                if day not in merges_by_day or merges_by_day[day].signature != signature
            }
            if not changed_days:
                return []
            for day in changed_days.keys() & merges_by_day.keys():
                self._require_growth(
                    merges_by_day[day], incoming_df.filter(col("day") == day)
                )

            batch_id = uuid.uuid4().hex
            views_df = self._with_viewers(
                incoming_df.filter(col("day").isin(*changed_days))
            )
            path = f"{self._folder}/viewings/{batch_id}"
            write_table(bucket_by_key(views_df, USER, "day"), path, "day")
        for day, signature in changed_days.items():
            self._add_to_totals(day, signature, batch_id, merges_by_day.get(day))
        return list(changed_days)

    def read(self) -> DataFrame:
        """Return each video's event count, distinct viewers, active days and mean completion."""
        columns = {
            "video_play_counts": col("plays"),
            "video_play_people_nums": col("viewers"),
            "active_days": col("days"),
            "one_video_play_per": try_divide("thousandths", "completions") / 1000,
        }
        return _sum_by_video(self._live_totals(self._merges())).select(
            "vid", *alias_columns(columns)
        )

    def _require_growth(
        self, previous_merge: _MergedDay, incoming_df: DataFrame
    ) -> None:
        combined_df = union_by_name([incoming_df, self._taken_back(previous_merge)])
        deltas_df = combined_df.groupBy("vid", USER).agg(F.sum("plays").alias("gain"))
        min_delta, max_delta = deltas_df.agg(F.min("gain"), F.max("gain")).first()
        if min_delta < 0 or max_delta == 0:
            raise ValueError(
                f"The delivery of {previous_merge.day} lacks rows that were merged before"
            )

    def _with_viewers(self, incoming_df: DataFrame) -> DataFrame:
        """Add a `viewers` flag that is 1 on the first day of each new (video, user) pair.

        Days are merged in date order, so the flag stays correct if the batch is interrupted.
        Stored views are filtered to the incoming pairs before the shuffle.
        """
        stored_df = self._scan(
            _VIEWS_SCHEMA, [merge.viewings for merge in self._merges()]
        )
        pairs_df = incoming_df.select("vid", USER)
        existing_df = filter_matching_rows(
            stored_df.filter(col("viewers") == 1), pairs_df, USER
        ).select("vid", USER)
        pair_window = Window.partitionBy("vid", USER).orderBy(asc_nulls_first("day"))
        is_first_view = (row_number().over(pair_window) == 1).cast("bigint")
        return (
            union_by_name([incoming_df, existing_df])
            .withColumn("viewers", is_first_view)
            .dropna(subset="day")
        )

    def _add_to_totals(
        self, day: str, signature: str, batch_id: str, previous_merge: _MergedDay | None
    ) -> None:
        """Write the day's changes to the totals. Completing this single write commits the merge."""
        merges = self._merges()
        views_df = self._scan(_VIEWS_SCHEMA, [self._viewings_path(day, batch_id)])
        deltas = [_sum_by_video(views_df).withColumn("days", lit(1).cast("bigint"))]
        if previous_merge:
            deltas.append(
                _sum_by_video(self._taken_back(previous_merge)).withColumn(
                    "days", lit(-1)
                )
            )
        if len(merges) % SNAPSHOT_INTERVAL == 0:
            deltas.append(self._live_totals(merges))
        name = f"{len(merges):06d}_{day}_{signature}_{batch_id}"
        write_attempt(
            _sum_by_video(union_by_name(deltas)), f"{self._folder}/totals/{name}"
        )

    def _taken_back(self, merge: _MergedDay) -> DataFrame:
        """Negate a merged day's sums. Viewers are not retracted, as its replacement has them too."""
        negated = {name: -col(name) for name in _SUMS_SCHEMA}
        return self._scan(_VIEWS_SCHEMA, [merge.viewings]).select(
            "vid", USER, *alias_columns(negated)
        )

    def _merges(self) -> list[_MergedDay]:
        merges = []
        for name, totals_path in sorted(
            list_stored_tables(self._spark, f"{self._folder}/totals").items()
        ):
            _, day, signature, batch_id = name.split("_")
            merges.append(
                _MergedDay(
                    day, signature, self._viewings_path(day, batch_id), totals_path
                )
            )
        return merges

    def _viewings_path(self, day: str, batch_id: str) -> str:
        return f"{self._folder}/viewings/{batch_id}/day={day}"

    def _live_totals(self, merges: Sequence[_MergedDay]) -> DataFrame:
        """Read the latest totals snapshot and all subsequent deltas."""
        snapshot_index = (
            max(len(merges) - 1, 0) // SNAPSHOT_INTERVAL * SNAPSHOT_INTERVAL
        )
        return self._scan(
            _TOTALS_SCHEMA, [merge.totals for merge in merges[snapshot_index:]]
        )

    def _scan(self, schema: Mapping[str, str], paths: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(to_ddl(schema)).parquet(*paths)


def event_day() -> Column:
    """Return a parsed event's UTC date as an ISO string, or "undated" if it is out of range."""
    return coalesce(times.to_date(col("action_time")).cast("string"), lit("undated"))


def _aggregate_daily_views(events: DataFrame) -> DataFrame:
    row_hash = xxhash64("vid", USER, "completion_thousandths")
    aggregations = {
        "plays": count("*"),
        "completions": count("completion_thousandths"),
        "thousandths": F.sum("completion_thousandths"),
        "checksum": F.sum(pmod(row_hash, lit(_CHECKSUM_RANGE))),
    }
    return events.groupBy(event_day().alias("day"), "vid", USER).agg(
        *alias_columns(aggregations)
    )


def _sum_by_video(df: DataFrame) -> DataFrame:
    """Group by video and sum the totals columns present in `df`."""
    sums = {
        name: F.sum(name)
        for name in _TOTALS_SCHEMA
        if name != "vid" and name in df.columns
    }
    return df.groupBy("vid").agg(*alias_columns(sums))
