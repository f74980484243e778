"""Per-user event recency, updated incrementally from the travel action and order streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from habitscope.functions.columns import alias_columns, null_to_zero
from habitscope.operators.combine import union_by_name
from habitscope.operators.joins import lookup_join
from habitscope.plans.travel.timeline import (
    TIME,
    TYPE,
    USER,
    get_last_event_times,
    merge_timeline,
)
from habitscope.sources.schemas import to_ddl
from habitscope.storage import materialize, scratch_scope
from habitscope.streaming.job import StreamingJob
from habitscope.streaming.keyed_table import KeyedTable

# Lookback windows for the recency table, in seconds.
LOOKBACK_SECONDS = (600, 1800, 3600)


def action_recency(
    actions: DataFrame,
    orders: DataFrame,
    output_dir: str,
    lookbacks: Sequence[int] = LOOKBACK_SECONDS,
) -> StreamingJob:
    """Build a job that maintains recency and lookback counts per user and event type.

    A new event advances the user's last event time, which affects all their rows. Each row thus
    also stores per-second event counts for the longest lookback, with older events in one entry.
    """
    columns = {
        USER: "bigint",
        TYPE: "int",
        **dict.fromkeys(["event_count", "last_time", "before_last"], "bigint"),
        **{f"within_{seconds}": "bigint" for seconds in lookbacks},
        "recent": f"array<struct<{TIME}: bigint, events: bigint>>",
    }
    schema = StructType.fromDDL(to_ddl(columns))
    table = KeyedTable(
        actions.sparkSession, f"{output_dir}/table", [USER, TYPE], schema
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        with scratch_scope(batch_df.sparkSession):
            incoming_df = materialize(
                batch_df.groupBy(*batch_df.columns).agg(count("*").alias("events"))
            )
            stored_df = table.read(matching=incoming_df.select(USER))
            counts_df = materialize(
                union_by_name(
                    [incoming_df, stored_df.select(USER, TYPE, inline("recent"))]
                )
            )
            table.upsert(_compute_recency(counts_df, lookbacks), batch_id)

    writer = merge_timeline(actions, orders).writeStream.foreachBatch(upsert_batch)
    return StreamingJob(writer, output_dir, lambda: table.read().drop("recent"))


def _compute_recency(counts_df: DataFrame, lookbacks: Sequence[int]) -> DataFrame:
    """Compute recency table rows from `events` counts per user, event type and timestamp."""
    last_times_df = get_last_event_times(counts_df).withColumnRenamed(
        "last_time", "user_last"
    )
    age = col("user_last") - col(TIME)
    compacted_df = (
        lookup_join(counts_df, last_times_df, [USER])
        .groupBy(USER, TYPE, "user_last", least(age, lit(max(lookbacks))))
        .agg(F.max(TIME).alias(TIME), F.sum("events").alias("events"))
    )
    aggregations = {
        "event_count": F.sum("events"),
        "last_time": F.max(TIME),
        "before_last": F.min(age),
        **{
            f"within_{seconds}": null_to_zero(F.sum(when(age < seconds, col("events"))))
            for seconds in lookbacks
        },
        "recent": collect_list(struct(TIME, "events")),
    }
    return compacted_df.groupBy(USER, TYPE).agg(*alias_columns(aggregations))
