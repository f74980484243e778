"""Distributed connected components for graphs of any size.

Each task contracts its edges into stars rooted at the minimum node. Overlapping stars from
different tasks are merged by a large-star and a small-star step (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014), which shortens every path by a constant factor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    nullif,
    posexplode,
)

from habitscope.llm.arrays import union_sets
from habitscope.operators.joins import salted_join
from habitscope.storage import materialize

# Number of edges a task buffers at once (about 100 MB).
LINKS_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each `node` of a two-column integer edge list with its connected `component`.

    A component is identified by its minimum node, which has no output row. Edge direction,
    duplicate edges, null endpoints and self-loops are ignored. Each iteration is materialized, so
    the query plan stays short and losing an executor only reruns that executor's tasks.
    """
    endpoints = greatest(*edges_df.columns).alias("node"), least(
        *edges_df.columns
    ).alias("component")
    edges_df = edges_df.select(*endpoints)
    while True:
        edges_df = materialize(
            edges_df.filter(col("node") != col("component")).distinct()
        )
        stars_df = materialize(_contract_edges(edges_df, links_per_task))
        if _are_disjoint_stars(stars_df):
            return stars_df
        edges_df = _small_star(materialize(_large_star(stars_df)))


def _contract_edges(edges_df: DataFrame, links_per_task: int) -> DataFrame:
    def build_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.stack(
            [column.to_numpy() for column in pa.concat_batches(batches).columns]
        )
        nodes, indices = np.unique(endpoints.astype(np.int64), return_inverse=True)
        roots = np.arange(len(nodes))
        union_sets(roots, *indices.reshape(2, -1))
        is_leaf = nodes[roots] != nodes
        return pa.record_batch(
            {"node": nodes[is_leaf], "component": nodes[roots[is_leaf]]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield build_stars(buffer)
                buffer = []
        if buffer:
            yield build_stars(buffer)

    num_partitions = max(math.ceil(edges_df.count() / links_per_task), 1)
    return edges_df.coalesce(num_partitions).mapInArrow(
        contract_partition, "node bigint, component bigint"
    )


def _are_disjoint_stars(stars_df: DataFrame) -> bool:
    """Return True if no leaf appears in a second edge, as either a leaf or a root."""
    endpoints_df = stars_df.select(
        posexplode(array("component", "node")).alias("is_leaf", "node")
    )
    is_shared = (F.max("is_leaf") == 1) & (count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(is_shared.alias("touching"))
        .filter("touching")
        .count()
        == 0
    )


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("component").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed(
        "node", "component"
    )
    joined_df = salted_join(edges_df, min_neighbours_df, ["component"])
    return joined_df.select("node", coalesce("least", "component").alias("component"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = salted_join(edges_df, _find_min_neighbours(edges_df), ["node"], "inner")
    node = coalesce(nullif("component", "least"), "node")
    return joined_df.select(node.alias("node"), col("least").alias("component"))
