"""Multi-index hashing over binary codes to generate candidate group pairs.

Vectors in dense buckets are first clustered around a leader, so a large set of near-duplicates
is treated as one group instead of being expanded into pairs. Vectors within half the threshold
angle of their leader form its core group, in which every pair matches by the triangle inequality;
the rest form its non-core group. Every vector without a leader is a singleton group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    xxhash64,
)

from habitscope.functions.columns import alias_columns
from habitscope.llm.buckets import (
    BUCKET,
    SKEWED_BUCKET_SIZE,
    Columns,
    iter_bucket_pairs,
    hamming_distances,
    scan_buckets,
    with_skewed_bucket_size,
)
from habitscope.llm.itq import MAX_KEY_BITS, MAX_TABLES, SKETCH_BITS, BinaryQuantizer
from habitscope.llm.vectors import paired_cosines, to_matrix, normalize_rows
from habitscope.operators.joins import lookup_join, salted_join
from habitscope.storage import materialize

_SKETCH_COLUMNS = [f"sketch_{word}" for word in range(SKETCH_BITS // 64)]
_LEADER_SKETCH_COLUMNS = [f"leader_{name}" for name in _SKETCH_COLUMNS]
_ENCODE_BATCH_ROWS = 512
# In the first tables, a bucket gets a leader if it holds enough vectors from a 1-in-8 sample.
_LEADER_TABLES = 16
_LEADER_STEP = 8
_LEADER_VOTES = 4
# Prevents floating-point error from admitting a vector just outside a core.
_CORE_MARGIN = 1e-9


def with_codes(vectors_df: DataFrame, quantizer: BinaryQuantizer) -> DataFrame:
    """Add each `vector`'s sketch and `buckets`. Vectors of different dimensions share no bucket."""
    quantizer_broadcast = vectors_df.sparkSession.sparkContext.broadcast(
        tuple(quantizer)
    )
    dimension_shift = MAX_KEY_BITS + MAX_TABLES.bit_length()

    def encode_chunk(chunk: pa.Array) -> pa.RecordBatch:
        fitted = BinaryQuantizer(*quantizer_broadcast.value)
        sketches, keys = fitted.encode(
            normalize_rows(to_matrix(chunk, len(fitted.centre)))
        )
        keys |= (
            chunk.value_lengths().to_numpy().astype(np.int64)[:, None]
            << dimension_shift
        )
        buckets = pa.ListArray.from_arrays(
            np.arange(len(chunk) + 1) * fitted.tables, keys.ravel()
        )
        return pa.record_batch([*sketches.T, buckets], [*_SKETCH_COLUMNS, "buckets"])

    @arrow_udf(
        f"struct<{', '.join(f'{n}: bigint' for n in _SKETCH_COLUMNS)}, buckets: array<bigint>>"
    )
    def encode_batch(batch: pa.Array) -> pa.Array:
        chunks = (
            batch[i : i + _ENCODE_BATCH_ROWS]
            for i in range(0, len(batch), _ENCODE_BATCH_ROWS)
        )
        return pa.concat_batches(map(encode_chunk, chunks)).to_struct_array()

    return vectors_df.withColumn("code", encode_batch("vector")).select(
        *vectors_df.columns, "code.*"
    )


def with_groups(
    encoded_df: DataFrame, radius: int, threshold: float, block_rows: int
) -> DataFrame:
    """Add each materialized vector's `group` (the group's minimum `id`) and group metadata.

    The metadata columns are `size`, `is_core` and `blocks`, the number of blocks of about
    `block_rows` rows needed to hold the group.
    """
    members_df = materialize(_assign_leaders(encoded_df, radius, threshold))
    group_stats_df = members_df.groupBy("leader", "is_core").agg(
        F.min("id").alias("group"), count("*").alias("size")
    )
    grouped_df = lookup_join(
        encoded_df,
        lookup_join(members_df, group_stats_df, ["leader", "is_core"]).drop("leader"),
        ["id"],
    )
    singleton_defaults = {"group": col("id"), "size": lit(1), "is_core": lit(False)}
    grouped_df = grouped_df.withColumns(
        {name: coalesce(name, default) for name, default in singleton_defaults.items()}
    )
    return grouped_df.withColumn("blocks", ceil(col("size") / block_rows))


def find_candidate_group_pairs(
    grouped_df: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Find group pairs whose members share a bucket and have sketches within the Hamming radius.

    Returns distinct rows of `left`, `left_blocks`, `right` and `right_blocks`. The group with
    fewer blocks is on the left.
    """

    def generate_candidates(batch: Columns) -> Iterator[Columns]:
        groups = batch["group"]
        blocks = batch["blocks"]
        spread = batch["spread"]
        for left, right in iter_bucket_pairs(batch[BUCKET]):
            distance = sum(
                hamming_distances(batch[word][left], batch[word][right])
                for word in _SKETCH_COLUMNS
            )
            within_radius = distance <= radius + spread[left] + spread[right]
            pairs = np.stack([left, right])[
                :, within_radius & (groups[left] != groups[right])
            ]
            left, right = np.where(
                blocks[pairs[0]] <= blocks[pairs[1]], pairs, pairs[::-1]
            )
            yield {
                "left": groups[left],
                "left_blocks": blocks[left],
                "right": groups[right],
                "right_blocks": blocks[right],
            }

    tiled_df = _tile_skewed_buckets(_build_index_entries(grouped_df), max_bucket_size)
    schema = "left bigint, left_blocks bigint, right bigint, right_blocks bigint"
    return scan_buckets(
        tiled_df, xxhash64("key", "tile"), generate_candidates, schema
    ).distinct()


def _assign_leaders(encoded_df: DataFrame, radius: int, threshold: float) -> DataFrame:
    """Return vectors within `radius` of a bucket leader, choosing the leader with the lowest hash."""

    @arrow_udf("double")
    def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(paired_cosines(to_matrix(left), to_matrix(right)))

    bucket = explode(F.slice("buckets", 1, _LEADER_TABLES)).alias(BUCKET)
    entries_df = encoded_df.select("id", *_SKETCH_COLUMNS, bucket)
    id_hash = xxhash64("id")
    leader_columns = dict(
        zip(["leader", *_LEADER_SKETCH_COLUMNS], ["id", *_SKETCH_COLUMNS])
    )
    sample_df = entries_df.filter(pmod(id_hash, lit(_LEADER_STEP)) == 0)
    leaders_df = sample_df.groupBy(BUCKET).agg(
        count("*").alias("votes"),
        *(
            min_by(source, id_hash).alias(name)
            for name, source in leader_columns.items()
        ),
    )
    candidates_df = lookup_join(
        entries_df, leaders_df.filter(col("votes") >= _LEADER_VOTES), [BUCKET], "inner"
    )
    within_radius_df = candidates_df.withColumn("spread", _distance_to_leader()).filter(
        col("spread") <= radius
    )
    leader_aggs = {
        name: min_by(name, xxhash64("leader")) for name in (*leader_columns, "spread")
    }
    members_df = materialize(
        within_radius_df.groupBy("id").agg(*alias_columns(leader_aggs))
    )

    vectors_df = encoded_df.select("id", "vector")
    pairs_df = salted_join(
        members_df, vectors_df.toDF("leader", "centre"), ["leader"], "inner"
    )
    is_core = (
        cosine_similarity("vector", "centre")
        >= math.sqrt((1 + threshold) / 2) + _CORE_MARGIN
    )
    return pairs_df.join(vectors_df, "id").select(
        *members_df.columns, is_core.alias("is_core")
    )


def _distance_to_leader() -> Column:
    return sum(
        bit_count(col(a).bitwiseXOR(col(b)))
        for a, b in zip(_SKETCH_COLUMNS, _LEADER_SKETCH_COLUMNS)
    )


def _build_index_entries(grouped_df: DataFrame) -> DataFrame:
    """Build one entry per vector and table, merging each core's entries within a bucket.

    A merged entry uses the leader's sketch. Its `spread`, the members' maximum distance from that
    sketch, widens the search radius so no candidate is lost.
    """
    entries_df = grouped_df.withColumn(BUCKET, explode("buckets"))
    key_columns = ["group", "blocks", BUCKET]
    non_core_df = entries_df.filter(~col("is_core")).select(
        *key_columns, *_SKETCH_COLUMNS, "id", lit(0).alias("spread")
    )
    core_groups = entries_df.filter("is_core").groupBy(
        *key_columns, *_LEADER_SKETCH_COLUMNS
    )
    return non_core_df.union(core_groups.agg(F.min("id"), F.max("spread")))


def _tile_skewed_buckets(entries_df: DataFrame, max_bucket_size: int) -> DataFrame:
    """Split each skewed bucket into slices and assign every pair of slices to a `tile`."""
    num_slices = coalesce(ceil(2 * col(SKEWED_BUCKET_SIZE) / max_bucket_size), lit(1))
    own_slice = pmod(F.hash("id"), num_slices)
    other_slice = col("other")
    replicated_df = with_skewed_bucket_size(
        entries_df, "id", max_bucket_size
    ).withColumn("other", explode(sequence(lit(0), num_slices - 1)))
    tile = (
        least(own_slice, other_slice) * num_slices + greatest(own_slice, other_slice)
    ).alias("tile")
    filtered_df = replicated_df.filter((other_slice != own_slice) | (num_slices == 1))
    return filtered_df.select(
        "group", "blocks", *_SKETCH_COLUMNS, "spread", col(BUCKET).alias("key"), tile
    )
