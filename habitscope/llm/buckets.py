"""Partition-local comparison of entries in the same hash bucket, avoiding a self-join."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from habitscope.operators.joins import lookup_join

BUCKET = "bucket"
SKEWED_BUCKET_SIZE = "crowd"
# Buckets larger than this are split before their entries are compared.
MAX_BUCKET_ENTRIES = 2048

_SAMPLES_PER_FULL_BUCKET = 32

Columns = Mapping[str, np.ndarray]


def with_skewed_bucket_size(
    df: DataFrame, member_col: str, max_entries: int
) -> DataFrame:
    """Add `SKEWED_BUCKET_SIZE`: the estimated `BUCKET` size if above `max_entries`, else null.

    Sizes are estimated from a sample of the members. They only affect partitioning, never results.
    """
    step = max(max_entries // _SAMPLES_PER_FULL_BUCKET, 1)
    sample_df = df.filter(pmod(xxhash64(member_col), lit(step)) == 0)
    sizes_df = sample_df.groupBy(BUCKET).agg(
        (F.count("*") * step).alias(SKEWED_BUCKET_SIZE)
    )
    return lookup_join(
        df, sizes_df.filter(col(SKEWED_BUCKET_SIZE) > max_entries), [BUCKET]
    )


def scan_buckets(
    df: DataFrame,
    bucket_expr: Column,
    scan_fn: Callable[[Columns], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `scan_fn` to batches of complete buckets, sorted by `BUCKET` and `df`'s first column.

    `bucket_expr` is an integer derived from each row, so it is not part of the shuffled data.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_buckets(batches):
            results = scan_fn(
                {name: batch[name].to_numpy() for name in batch.column_names}
            )
            yield from filter(len, map(pa.record_batch, results))

    partitioned_df = df.repartition(bucket_expr).withColumn(BUCKET, bucket_expr)
    sorted_df = partitioned_df.sortWithinPartitions(BUCKET, df.columns[0])
    return sorted_df.mapInArrow(scan_partition, schema)


def iter_bucket_pairs(buckets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-bucket index pairs from the sorted `buckets`, at offset 1, then 2, and so on."""
    left = np.arange(len(buckets))
    for offset in count(1):
        left = left[: np.searchsorted(left, len(buckets) - offset)]
        left = left[buckets[left] == buckets[left + offset]]
        if not len(left):
            return
        yield left, left + offset


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distances between 64-bit codes."""
    return np.bitwise_count((left ^ right).view(np.uint64))


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*carryover, batch])
        buckets = combined[BUCKET].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        carryover = [combined[last_bucket_start:]]
        yield combined[:last_bucket_start]
    yield from carryover
