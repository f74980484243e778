"""Compute exact word n-gram counts for a corpus, keyed by 64-bit hash.

Tokens are ASCII-lowercased words, plus one end token per text. Tasks pre-aggregate their counts and
shuffle them as sorted arrays, one per hash range, which is much cheaper than one row per n-gram.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from habitscope.functions.columns import null_to_zero
from habitscope.llm.arrays import (
    KeyCounts,
    merge_key_counts,
    run_starts,
    splitmix64_hash,
)
from habitscope.llm.documents import TEXT
from habitscope.llm.texts import Words, iter_text_batches, release_unused_memory

# The low bits of a key encode the n-gram length minus one.
MAX_ORDER = 4
# Approximate text size per merge task, which amounts to a few million n-grams.
RANGE_BYTES = 4 * 1024 * 1024
MIN_RANGES = 64

# End-of-text token, also the context of the first word. A word has this key only by hash collision.
END_TOKEN_KEY = 0

_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


class Tokens(NamedTuple):
    """The ordered token keys for a batch of texts, and the token count per text."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        words = Words.of(pc.ascii_lower(texts))
        keys = (words.distinct_hashes() & -MAX_ORDER)[words.indexes]
        return cls(
            np.insert(keys, np.cumsum(words.counts), END_TOKEN_KEY), words.counts + 1
        )

    def preceding(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag `values` by one token within each text, using `fill_value` for the first token."""
        shifted = np.roll(values, 1)
        shifted[run_starts(self.counts)] = fill_value
        return shifted

    def ngrams(self, order: int) -> list[np.ndarray]:
        """Return the key of the n-gram ending at each token, for each length up to `order`."""
        keys = [self.keys]
        for context_len in range(1, order):
            hashes = splitmix64_hash(
                self.preceding(keys[-1], END_TOKEN_KEY) * _HASH_MULTIPLIER
                + self.keys
                + context_len
            )
            keys.append(hashes & -MAX_ORDER | context_len)
        return keys


def count_ngrams(documents: DataFrame, order: int) -> DataFrame:
    """Return the `key`, `length` and `count` of every n-gram of up to `order` tokens.

    Keys come in sorted runs. A task emits each n-gram once per partial aggregate, however frequent.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}")
    text_bytes = documents.agg(null_to_zero(F.sum(octet_length(TEXT)))).first()[0]
    num_ranges = max(math.ceil(text_bytes / RANGE_BYTES), MIN_RANGES)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            Tokens.of(texts)
            for batch in batches
            for (texts,) in iter_text_batches(batch[TEXT])
        )
        chunk_counts = (
            KeyCounts.of(np.concatenate(tokens.ngrams(order))) for tokens in chunks
        )
        for counts in merge_key_counts(chunk_counts):
            range_ids, starts = np.unique(
                (counts.keys >> 32) * num_ranges >> 32, return_index=True
            )
            offsets = np.append(starts, len(counts.keys))
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values) for values in counts
            ]
            yield pa.record_batch(
                [range_ids, *list_arrays], ["range", "keys", "counts"]
            )
            del counts, list_arrays
        release_unused_memory()

    schema = "range bigint, keys array<bigint>, counts array<bigint>"
    partial_counts = documents.select(TEXT).mapInArrow(count_partition, schema)
    merged = partial_counts.groupBy("range").applyInArrow(
        _merge_range, "key bigint, count bigint"
    )
    return merged.withColumn(
        "length", (col("key").bitwiseAND(MAX_ORDER - 1) + 1).cast("int")
    )


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = KeyCounts.of(np.zeros(0, np.int64))
    for batch in batches:
        batch_counts = [batch[name].flatten().to_numpy() for name in ("keys", "counts")]
        total = KeyCounts.merged([total, batch_counts])
    yield pa.record_batch({"key": total.keys, "count": total.counts})
    release_unused_memory()
