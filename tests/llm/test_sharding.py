from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from habitscope.llm.queries import document_shards
from habitscope.llm.sharding import ShardLayout, with_shards, write_shards
from tests.frames import physical_plan, collect_sorted
from tests.llm.corpus import documents, make_edge_case_rows, read_parquet_rows


def test_slots_are_assigned_round_robin_in_preference_order():
    layout = ShardLayout.even(5, slots=101)
    preferences = [list(layout.preferences(shard)) for shard in range(5)]
    assert all(sorted(order) == list(range(101)) for order in preferences)
    shard_by_slot = {}
    for turn in range(101):
        shard_by_slot[
            next(slot for slot in preferences[turn % 5] if slot not in shard_by_slot)
        ] = (turn % 5)
    assert layout.lookup_table() == [shard_by_slot[slot] for slot in range(101)]


def test_slots_are_distributed_evenly_or_by_weight():
    assert set(Counter(ShardLayout.even(64).lookup_table()).values()) == {1024, 1025}
    weighted_counts = Counter(ShardLayout({7: 1, 9: 3}, slots=401).lookup_table())
    assert weighted_counts == {7: 101, 9: 300}


def test_adding_a_shard_reassigns_few_slots():
    before, after = (
        ShardLayout.even(num_shards).lookup_table() for num_shards in (64, 65)
    )
    assert sum(old != new for old, new in zip(before, after)) < 1.5 * len(before) / 65


@pytest.mark.parametrize(
    "weights, slots", [({}, 7), ({0: 0}, 7), ({0: 1}, 9), ({0: 1}, 2**31 - 1)]
)
def test_rejects_invalid_layouts(weights, slots):
    with pytest.raises(ValueError):
        ShardLayout(weights, slots)


def test_shard_assignment_uses_broadcast_join(spark):
    plan = physical_plan(
        with_shards(spark.range(10), ShardLayout.even(3, 101), key="id")
    )
    assert "BroadcastHashJoin" in plan
    assert not any(
        operator in plan for operator in ("hashpartitioning", "Python", "Arrow", "RDD")
    )


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    df = documents(spark, make_edge_case_rows())
    stale_df = df.withColumns({"shard": lit("old"), "slot": lit("old")})
    stored_df = write_shards(
        stale_df, ShardLayout.even(3, 101), str(tmp_path / "shards")
    )
    assert Counter(stored_df.drop("shard", "slot").collect()) == Counter(df.collect())
    assert {path.name for path in tmp_path.glob("shards/shard=*")} == {
        f"shard={n}" for n in range(3)
    }
    assignments = set(collect_sorted(stored_df, "doc_id", "shard"))
    assert len(assignments) == len({doc_id for doc_id, *_ in make_edge_case_rows()})


def test_write_shards_handles_empty_input(spark, tmp_path):
    stored_df = write_shards(
        documents(spark, []), ShardLayout.even(3, 101), str(tmp_path / "none")
    )
    assert stored_df.collect() == []


def test_shards_match_reference_on_sample_corpus(spark, small_tables):
    lookup_table = ShardLayout.even(64).lookup_table()
    expected = []
    for row in read_parquet_rows(small_tables):
        unsigned_hash = xxh64_intdigest(str(row["doc_id"]).encode(), 42)
        text_bytes = row["text"].encode()
        slot = (unsigned_hash - (unsigned_hash >> 63 << 64)) % len(lookup_table)
        expected.append(
            (
                row["doc_id"],
                lookup_table[slot],
                slot,
                len(text_bytes),
                zlib.crc32(text_bytes),
            )
        )
    assert collect_sorted(document_shards(spark, small_tables)) == sorted(expected)
