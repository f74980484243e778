"""Executor-side text utilities: byte access, word splitting and size-based batching."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

# Intermediate arrays use about 20 times as much memory as the input text.
BATCH_BYTES = 2 * 1024 * 1024
# Matches the seed of Spark's `xxhash64`, so every hash can be reproduced in SQL.
HASH_SEED = 42


class Words(NamedTuple):
    """Dictionary-encoded words: ordered `indexes` into `distinct`, and word `counts` per text."""

    distinct: pa.Array
    indexes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        words, counts = split_words(texts)
        encoded = pc.dictionary_encode(words)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), counts
        )

    def distinct_hashes(self) -> np.ndarray:
        """Return the XXH64 hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = map(xxh64_intdigest, word_bytes, repeat(HASH_SEED))
        return np.fromiter(hashes, np.uint64, len(word_bytes)).view(np.int64)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace only, returning the flattened words and the count per text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), word_lists.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.int64)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' bytes and the n + 1 offsets that delimit them."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))


def iter_text_batches(
    texts: pa.Array, *other_columns: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[pa.Array, ...]]:
    """Slice equal-length columns into batches with about `batch_bytes` of text each.

    Texts are never split across batches. Null texts are replaced with empty strings.
    """
    texts = texts.fill_null("")
    batch_ids = get_bytes_and_offsets(texts)[1][:-1] // batch_bytes
    starts = np.flatnonzero(np.diff(batch_ids)) + 1
    for start, end in pairwise([0, *starts.tolist(), len(texts)]):
        yield tuple(column[start:end] for column in (texts, *other_columns))
    release_unused_memory()


def release_unused_memory() -> None:
    """Release unused memory from the Arrow memory pools.

    Workers are reused across tasks, and their allocators would otherwise retain peak memory.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def make_text_udf(
    batch_fn: Callable[..., Mapping[str, np.ndarray | pa.Array]],
    fields: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Wrap `batch_fn` in a struct-returning Arrow UDF over a text column and any other columns.

    `batch_fn` is called on each batch from `iter_text_batches` and returns one array per field.
    """

    def process_batch(*columns: pa.Array) -> pa.Array:
        batches = iter_text_batches(*columns, batch_bytes=batch_bytes)
        results = [pa.record_batch(batch_fn(*batch)) for batch in batches]
        return pa.concat_batches(results).to_struct_array()

    # Marked nondeterministic only so Spark doesn't evaluate it for both a filter and a projection.
    return arrow_udf(process_batch, f"struct<{fields}>").asNondeterministic()
