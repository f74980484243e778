"""Streaming results must match batch results regardless of micro-batch boundaries or restarts."""

from __future__ import annotations

import os
import time
from pathlib import Path

import pytest

from habitscope.plans.retention.events import parse_events
from habitscope.sql_definitions import load_sql_definition
from habitscope.streaming import queries
from habitscope.streaming.daily_videos import DailyVideoStats, event_day
from habitscope.streaming.keyed_table import KeyedTable
from tests.awkward_tables import generate_edge_case_tables, write_table
from tests.compare import assert_same_table, run_sql
from tests.frames import counting_rows_read, create_df, create_input_df, collect_sorted

EDGE_CASE_TABLES = generate_edge_case_tables()
NUM_INPUT_BATCHES = 3


def delete_last_commit(job_dir: Path) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    commits_dir = job_dir / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("query", "sources"),
    [
        (queries.stream_user_totals, ["video_log"]),
        (queries.stream_hourly_retention, ["video_log"]),
        (queries.stream_action_recency, ["travel_actions", "order_history"]),
    ],
)
def test_stream_matches_batch_with_late_data_restarts_and_replays(
    spark, tmp_path, query, sources
):
    data_dir = tmp_path / "data"
    job_dir = tmp_path / "job"
    for batch_index in range(NUM_INPUT_BATCHES):
        for name in sources:
            rows = EDGE_CASE_TABLES[name][batch_index::NUM_INPUT_BATCHES]
            write_table(
                data_dir / f"{name}.parquet" / f"{batch_index}.parquet", name, rows
            )
        if batch_index == NUM_INPUT_BATCHES - 1:
            delete_last_commit(job_dir)
        result_df = query(spark, str(data_dir), str(job_dir))
    assert_same_table(
        result_df.toArrow(), run_sql(load_sql_definition(query.__name__), str(data_dir))
    )


def test_keyed_table_keeps_latest_row_across_snapshots(spark, tmp_path):
    def make_batch(*pairs):
        return create_df(spark, pairs, key="int", value="string")

    table = KeyedTable(
        spark, str(tmp_path), ["key"], make_batch().schema, snapshot_every=2
    )
    assert collect_sorted(table.read()) == []
    for batch_id in range(4):
        table.upsert(
            make_batch((0, f"latest {batch_id}"), (batch_id + 1, f"added {batch_id}")),
            batch_id,
        )
    table.upsert(make_batch((0, "replayed")), 3)

    assert collect_sorted(table.read()) == [
        (0, "latest 3"),
        *((n + 1, f"added {n}") for n in range(4)),
    ]
    assert {Path(file).parts[-3] for file in table.read().inputFiles()} == {"2", "3"}


def test_keyed_table_lookup_prunes_buckets(spark, tmp_path):
    df = spark.range(0, 600_000, 1, 1).selectExpr("id AS key", "id * 2 AS value")
    table = KeyedTable(spark, str(tmp_path), ["key"], df.schema)
    table.upsert(df, 0)
    table.upsert(create_df(spark, [(7, -1)], key="bigint", value="bigint"), 1)
    with counting_rows_read(spark, str(tmp_path)) as rows_read:
        assert collect_sorted(
            table.read(create_df(spark, [(7,), (8,)], key="bigint"))
        ) == [(7, -1), (8, 16)]
    assert 0 < sum(rows_read) <= 100_000


def test_user_totals_use_rocksdb_state_store(spark, small_tables, tmp_path):
    queries.stream_user_totals(spark, small_tables, str(tmp_path))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "progress" / "offsets" / "0").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_merge_days_recomputes_on_late_data_and_rejects_partial_days(spark, tmp_path):
    def make_events(*views):
        columns = ("timestamp_of_behavior", "uid", "vid")
        return parse_events(
            create_input_df(
                spark, "video_log", [dict(zip(columns, view)) for view in views]
            )
        )

    early = [(0, 1, 9), (0, 2, 9)]
    late = [(0, 1, 9), (0, 3, 9), (0, 3, 8)]
    next_day = (10**8, 3, 9)
    stats = DailyVideoStats(spark, str(tmp_path))
    stats.merge_days(make_events(*early, next_day))
    assert stats.merge_days(make_events(*early, *late, next_day)) == ["1970-01-01"]
    with pytest.raises(ValueError, match="1970-01-01 lacks rows"):
        stats.merge_days(make_events(*late))
    assert collect_sorted(stats.read()) == [(8, 1, 1, 1, None), (9, 5, 3, 2, None)]


def test_merge_days_is_idempotent_order_independent_and_resumable(spark, tmp_path):
    views = [
        (1, 1, "10"),
        (1, 2, "0"),
        (1, 2, "0"),
        (2, 1, "5"),
        (3, 1, "-"),
        (3, 3, "5"),
    ]
    rows = [
        {
            "uid": uid,
            "vid": 9,
            "timestamp_of_behavior": (day - 1) * 86_400_000,
            "video_duration": "10",
            "video_playback_time": playback_time,
        }
        for day, uid, playback_time in views
    ]
    events_df = parse_events(create_input_df(spark, "video_log", rows))
    stats = DailyVideoStats(spark, str(tmp_path))

    for day in ("1970-01-03", "1970-01-02"):
        assert stats.merge_days(events_df.filter(event_day() == day)) == [day]
    (success_marker,) = tmp_path.glob("totals/*_1970-01-02_*/*/_SUCCESS")
    success_marker.unlink()

    assert stats.merge_days(events_df) == ["1970-01-01", "1970-01-02"]
    assert stats.merge_days(events_df) == []
    assert collect_sorted(stats.read()) == [(9, 6, 3, 3, 0.4)]
