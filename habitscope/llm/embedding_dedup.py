"""Near-duplicate embedding detection: binary-code candidate search with exact cosine reranking."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from habitscope.functions.columns import null_to_zero
from habitscope.llm.arrays import union_sets
from habitscope.llm.buckets import MAX_BUCKET_ENTRIES
from habitscope.llm.components import connected_components
from habitscope.llm.embedding_index import (
    find_candidate_group_pairs,
    with_codes,
    with_groups,
)
from habitscope.llm.itq import fit_quantizer
from habitscope.llm.vectors import cross_cosines, paired_cosines, to_matrix
from habitscope.operators.joins import salted_join
from habitscope.storage import materialize

VEC_ID = "vec_id"
EMBEDDING = "embedding"


@dataclass(frozen=True)
class EmbeddingSearch:
    """Settings for linking vectors whose cosine similarity is at least `threshold`.

    The index is fitted on at most `sample_rows` vectors and sized to reach the target `recall` for
    pairs exactly at the threshold; recall is higher for more similar pairs. A task compares at most
    about `bucket_entries` sketches, or two blocks of about `block_rows` vectors, pairwise.
    """

    threshold: float = 0.9
    recall: float = 0.98
    sample_rows: int = 4096
    bucket_entries: int = MAX_BUCKET_ENTRIES
    block_rows: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("The threshold must lie strictly between 0 and 1")


def find_embedding_duplicates(
    embeddings_df: DataFrame, settings: EmbeddingSearch = EmbeddingSearch()
) -> DataFrame:
    """Cluster near-duplicates, returning `n_links`, `component_id` and `kept` for each `vec_id`.

    `component_id` is the minimum id in the connected component. Every link is verified in double
    precision. Vectors that are null, empty or zero, or contain a null or non-finite element, are
    never linked, nor are vectors of different dimensions. Duplicate ids are reduced to the first
    valid vector in array sort order. Rows with a null id produce a single unlinked row, which is
    kept. Empty input produces an empty result.
    """
    vectors_df = _materialize_vectors(embeddings_df)
    valid_df = vectors_df.dropna()
    if num_vectors := valid_df.count():
        clusters_df = _cluster_vectors(valid_df, num_vectors, settings)
    else:
        clusters_df = valid_df.select(
            "id", col("id").alias("n_links"), col("id").alias("component")
        )
    component = coalesce("component", "id")
    return vectors_df.join(clusters_df, "id", "left").select(
        col("id").alias(VEC_ID),
        null_to_zero("n_links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def estimate_link_recall(
    embeddings_df: DataFrame,
    result_df: DataFrame,
    threshold: float,
    sample_rows: int = 1024,
) -> float | None:
    """Estimate the fraction of true links that `find_embedding_duplicates` found.

    Compares at most `sample_rows` vectors with all others by brute force. Returns None if the
    sample has no true links.
    """
    valid_df = _materialize_vectors(embeddings_df).dropna()
    sample = _sample_vectors(valid_df, valid_df.count(), sample_rows)
    queries = (
        sample["id"].to_numpy(),
        to_matrix(sample["vector"]),
        _lengths(sample["vector"]),
    )
    broadcast_queries = embeddings_df.sparkSession.sparkContext.broadcast(queries)

    @arrow_udf("bigint")
    def count_true_links(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        query_ids, matrix, lengths = broadcast_queries.value
        is_linked = (
            cross_cosines(to_matrix(vectors, matrix.shape[1]), matrix) >= threshold
        )
        is_linked &= _lengths(vectors)[:, None] == lengths
        return pa.array(
            (is_linked & (ids.to_numpy()[:, None] != query_ids)).sum(axis=1)
        )

    expected_links = valid_df.agg(F.sum(count_true_links("id", "vector"))).first()[0]
    sampled_df = result_df.filter(col(VEC_ID).isin(sample["id"].to_pylist()))
    return (
        sampled_df.agg(F.sum("n_links")).first()[0] / expected_links
        if expected_links
        else None
    )


def _materialize_vectors(embeddings_df: DataFrame) -> DataFrame:
    """Materialize one row per `id`, with a null `vector` if the id has no valid embedding."""

    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < float("inf"), lit(False))

    is_valid = forall(EMBEDDING, is_finite) & exists(
        EMBEDDING, lambda value: value != 0
    )
    by_id = embeddings_df.groupBy(col(VEC_ID).cast("bigint").alias("id"))
    return materialize(by_id.agg(F.min(when(is_valid, col(EMBEDDING))).alias("vector")))


def _sample_vectors(
    valid_df: DataFrame, num_vectors: int, sample_rows: int
) -> dict[str, pa.Array]:
    """Collect a deterministic sample of up to `sample_rows` vectors, regardless of partitioning."""
    sample_hash = xxhash64("id", lit("sample"))
    sampled_df = valid_df.filter(
        pmod(sample_hash, lit(max(num_vectors // (2 * sample_rows), 1))) == 0
    )
    table = sampled_df.orderBy(sample_hash).limit(sample_rows).toArrow()
    return {name: table[name].combine_chunks() for name in table.column_names}


def _cluster_vectors(
    valid_df: DataFrame, num_vectors: int, settings: EmbeddingSearch
) -> DataFrame:
    sample = to_matrix(
        _sample_vectors(valid_df, num_vectors, settings.sample_rows)["vector"]
    )
    quantizer = fit_quantizer(
        sample, num_vectors, settings.threshold, settings.recall, settings.seed
    )
    encoded_df = materialize(with_codes(valid_df, quantizer))
    grouped_df = with_groups(
        encoded_df, quantizer.radius, settings.threshold, settings.block_rows
    )
    # Vectors in a core group are already connected, so collapse them into a single graph node.
    is_core = col("is_core")
    grouped_df = grouped_df.withColumn(
        "node", when(is_core, col("group")).otherwise(col("id"))
    )

    candidates_df = find_candidate_group_pairs(
        grouped_df, quantizer.radius, settings.bucket_entries
    )
    verified_df = materialize(
        _rerank(_build_block_pairs(grouped_df, candidates_df), settings.threshold)
    )
    components_df = connected_components(verified_df.select("node", "root"))
    link_counts_df = verified_df.groupBy("id").agg(F.sum("links").alias("links"))

    core_link_count = when(is_core, col("size") - 1).otherwise(0).alias("within_core")
    labelled_df = salted_join(
        grouped_df.select("id", "node", core_link_count), components_df, ["node"]
    )
    return labelled_df.join(link_counts_df, "id", "left").select(
        "id",
        (col("within_core") + null_to_zero("links")).alias("n_links"),
        coalesce("component", "node").alias("component"),
    )


def _build_block_pairs(grouped_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Pair the vector blocks to compare, across candidate groups and within non-core groups."""
    block = pmod(F.hash("id"), "blocks").alias("block")
    blocks_df = grouped_df.groupBy("group", block).agg(
        collect_list(struct("id", "node", "vector"))
    )
    needs_self_pair = ~col("is_core") & (col("size") > 1) & (col("id") == col("group"))
    pairs_df = candidates_df.union(
        grouped_df.filter(needs_self_pair).select("group", "blocks", "group", "blocks")
    )
    # Replicate the smaller group so the larger group's blocks are never duplicated in a shuffle.
    for side in ("left", "right"):
        block_ids = explode(sequence(lit(0), col(f"{side}_blocks") - 1))
        join_keys = [side, f"{side}_block"]
        pairs_df = pairs_df.withColumn(join_keys[1], block_ids).join(
            blocks_df.toDF(*join_keys, f"{side}_rows"), join_keys
        )
    is_same_group = col("left") == col("right")
    is_same_block = (is_same_group & (col("left_block") == col("right_block"))).alias(
        "is_mirror"
    )
    unique_pairs_df = pairs_df.filter(
        ~is_same_group | (col("left_block") <= col("right_block"))
    )
    return unique_pairs_df.select("left_rows", "right_rows", is_same_block)


def _rerank(block_pairs_df: DataFrame, threshold: float) -> DataFrame:
    """Verify candidate pairs by exact cosine similarity.

    Each output row has a linked vector's `id`, its `node`, a `root` connected to that node, and a
    count of `links`.
    """

    def rerank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left_blocks, right_blocks, same_block_flags = batch.columns
            is_same_block = same_block_flags.to_numpy(zero_copy_only=False)
            is_singleton_pair = (
                (_lengths(left_blocks) == 1)
                & (_lengths(right_blocks) == 1)
                & ~is_same_block
            )
            singletons = (
                side.filter(is_singleton_pair).flatten()
                for side in (left_blocks, right_blocks)
            )
            results = [_compare_singletons(*singletons, threshold)]
            for row in np.flatnonzero(~is_singleton_pair):
                left = left_blocks[row].values
                right = right_blocks[row].values
                results.append(
                    _compare_blocks(left, right, is_same_block[row], threshold)
                )
            yield pa.concat_batches(results)

    links_df = block_pairs_df.mapInArrow(
        rerank_partition, "id bigint, node bigint, root bigint, links bigint"
    )
    return links_df.groupBy("id", "node", "root").agg(F.sum("links").alias("links"))


def _compare_singletons(
    left: pa.Array, right: pa.Array, threshold: float
) -> pa.RecordBatch:
    similarities = paired_cosines(
        to_matrix(left.field("vector")), to_matrix(right.field("vector"))
    )
    linked_indices = np.flatnonzero(similarities >= threshold)
    return _summarise_links(left, right, linked_indices, linked_indices)


def _compare_blocks(
    left: pa.Array, right: pa.Array, is_same_block: bool, threshold: float
) -> pa.RecordBatch:
    similarities = cross_cosines(
        to_matrix(left.field("vector")), to_matrix(right.field("vector"))
    )
    is_linked = similarities >= threshold
    if is_same_block:
        is_linked &= left.field("id").to_numpy()[:, None] < right.field("id").to_numpy()
    return _summarise_links(left, right, *np.nonzero(is_linked))


def _summarise_links(
    left: pa.Array, right: pa.Array, left_indices: np.ndarray, right_indices: np.ndarray
) -> pa.RecordBatch:
    """Aggregate links into one row per linked vector."""
    ids, nodes = (
        np.concatenate([side.field(name).to_numpy() for side in (left, right)])
        for name in ("id", "node")
    )
    endpoints = left_indices, right_indices + len(left)
    link_counts = np.bincount(np.concatenate(endpoints), minlength=len(ids))
    roots = np.arange(len(ids))
    union_sets(roots, *endpoints)
    batch = pa.record_batch(
        {"id": ids, "node": nodes, "root": nodes[roots], "links": link_counts}
    )
    return batch.filter(pa.array(link_counts > 0))


def _lengths(list_array: pa.Array) -> np.ndarray:
    return list_array.value_lengths().to_numpy()
