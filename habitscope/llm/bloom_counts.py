"""A log-frequency Bloom filter that stores approximate counts in about two bytes per key.

Each count is quantised to a level on a logarithmic scale, and its key is inserted at every level up
to that one (Talbot and Osborne, "Smoothed Bloom Filter Language Models", 2007). A lookup probes
successive levels until the first miss. Levels are never underestimated, and are overestimated by
one about 1% of the time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, log

from habitscope.llm.arrays import run_positions, splitmix64_hash, sort_by_key
from habitscope.llm.texts import release_unused_memory
from habitscope.storage import materialize

# Counts at the same level are within 20% of their mean. Counts 1, 2 and 3 each get their own level.
LEVEL_BASE = 1.5
BITS_PER_INSERTION = 12

# All bits of an insertion are in one 64-bit word, so a probe needs a single memory read.
_NUM_HASHES = 5
_MIN_WORDS = 1024


def quantize_count(count_col: Column | str) -> Column:
    """Quantise a positive count to a 1-based logarithmic level."""
    return (floor(log(LEVEL_BASE, count_col)) + 1).cast("int")


def compute_filter_size(num_insertions: int) -> int:
    """Return the filter size, in 64-bit words, for keys whose levels sum to `num_insertions`."""
    return max(math.ceil(num_insertions * BITS_PER_INSERTION / 64), _MIN_WORDS)


def build_filter(levels_df: DataFrame, num_words: int) -> np.ndarray:
    """Build a Bloom filter from uniformly hashed `key`s and their `level`.

    Words are computed on the executors. The word index increases with the key, so for sorted runs
    of keys each word is sent to the driver about once.
    """

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, levels = (column.to_numpy() for column in batch.columns)
            positions = _compute_bit_positions(
                np.repeat(keys, levels), run_positions(levels) + 1, num_words
            )
            word_indices, masks = sort_by_key(*positions)
            starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
            merged = word_indices[starts].astype(np.uint32), np.bitwise_or.reduceat(
                masks, starts
            )
            yield pa.record_batch(
                [[values.tobytes()] for values in merged], ["places", "bits"]
            )
        release_unused_memory()

    partials_df = levels_df.select("key", "level").mapInArrow(
        set_bits, "places binary, bits binary"
    )
    bloom_filter = np.zeros(num_words, np.uint64)
    # Materialize, then fetch one partition at a time, so the driver holds only the filter in full.
    for word_indices, masks in materialize(partials_df).toLocalIterator():
        bloom_filter[np.frombuffer(word_indices, np.uint32)] |= np.frombuffer(
            masks, np.uint64
        )
    return bloom_filter


def probe_levels(
    bloom_filter: np.ndarray, keys: np.ndarray, max_levels: np.ndarray
) -> np.ndarray:
    """Return each key's level, or 0 if absent, probing no higher than its `max_levels` entry."""
    levels = np.zeros(len(keys), np.int64)
    active_indices = np.arange(len(keys))
    for level in count(1):
        active_indices = active_indices[max_levels[active_indices] >= level]
        if not len(active_indices):
            return levels
        word_indices, masks = _compute_bit_positions(
            keys[active_indices], level, len(bloom_filter)
        )
        active_indices = active_indices[bloom_filter[word_indices] & masks == masks]
        levels[active_indices] = level


def _compute_bit_positions(
    keys: np.ndarray, levels: np.ndarray | int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask for each (key, level) pair."""
    word_indices = ((((keys >> 32) + 2**31) * num_words >> 32) + levels) % num_words
    hashes = splitmix64_hash(keys + levels).view(np.uint64)
    masks = np.zeros(len(keys), np.uint64)
    for _ in range(_NUM_HASHES):
        masks |= np.uint64(1) << (hashes & np.uint64(63))
        hashes >>= np.uint64(6)
    return word_indices, masks
