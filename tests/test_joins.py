from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from habitscope.operators.joins import LookupTable, lookup_join, anti_join
from tests.frames import create_df, physical_plan, collect_sorted


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where one third of the rows have key 0 and one sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN NULL ELSE id % 500 END AS key"
    )
    return spark.range(0, 6_000, numPartitions=16).selectExpr(key_expr, "id")


@pytest.fixture
def names(spark):
    keys = [None, *range(400)]
    return create_df(
        spark, [(key, f"name {key}") for key in keys], key="int", name="string"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_with_different_key_types(
    at_scale, skewed, names, how
):
    joined_df = lookup_join(skewed, names, ["key"], how)
    assert "Broadcast" not in physical_plan(joined_df)
    assert collect_sorted(joined_df) == collect_sorted(skewed.join(names, "key", how))


def test_null_safe_join_matches_null_keys(at_scale, skewed, names):
    joined_df = lookup_join(skewed, names, ["key"], null_safe=True)
    assert collect_sorted(joined_df.filter("key IS NULL").groupBy("name").count()) == [
        ("name None", 1_000)
    ]


def test_hot_key_is_spread_across_partitions(spark, at_scale, skewed, names):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = lookup_join(skewed, names, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        assert joined_df.filter("key = 0").select("task").distinct().count() >= 4
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_small_lookup_table_is_broadcast(skewed, names):
    assert "BroadcastHashJoin" in physical_plan(lookup_join(skewed, names, ["key"]))


def test_table_with_large_uncompressed_size_is_not_broadcast(spark):
    padded_df = spark.range(100_000).selectExpr(
        "id AS key", "repeat('x', 1000) AS padding"
    )
    assert not LookupTable.of(padded_df).is_small
    assert LookupTable.of(padded_df.drop("padding")).is_small


def test_anti_join_preserves_null_keys_and_duplicates(spark):
    left_df = create_df(spark, zip([1, 2, 2, None]), key="int")
    right_df = create_df(spark, zip([1, 1, None]), key="int")
    assert collect_sorted(anti_join(left_df, right_df, ["key"])) == [
        (2,),
        (2,),
        (None,),
    ]
