"""Helpers for scoring with a model that is too large to broadcast.

Frequent entries are broadcast, and the rest (the long tail) stay in a table. A first pass lists the
keys that each text needs but the broadcast lacks. These are joined to the tail, and the matches are
attached to the text for the scoring pass. The broadcast size limit therefore only affects the query
plan; no model entry is ever dropped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, explode, lit, struct

from habitscope.llm.arrays import SortedArrays, run_sums, sort_by_key
from habitscope.llm.documents import CONTENT
from habitscope.operators.joins import lookup_join, salted_join
from habitscope.storage import materialize

TAIL_ENTRIES = "tail_entries"
EMPTY_ENTRIES: SortedArrays = np.zeros(0, np.int64), np.zeros(0, np.float32)

_ENTRIES_SCHEMA = "array<struct<key: bigint, value: float>>"


def with_tail_entries(
    texts: DataFrame, tail: DataFrame | None, missing_keys: Column
) -> DataFrame:
    """Add `TAIL_ENTRIES`: the (`key`, `value`) rows of `tail` matching each text's `missing_keys`.

    Lookups are deduplicated by `CONTENT` hash, so duplicate texts share one lookup and no list is
    longer than one text's keys. If `tail` is None, no keys are computed and nothing is shuffled.
    """
    if tail is None:
        return texts.withColumn(TAIL_ENTRIES, lit(None).cast(_ENTRIES_SCHEMA))
    lookup_keys = materialize(
        texts.select(CONTENT, explode(missing_keys).alias("key")).distinct()
    )
    entries = (
        collect_list(struct("key", "value")).cast(_ENTRIES_SCHEMA).alias(TAIL_ENTRIES)
    )
    matches = (
        salted_join(lookup_keys, tail, ["key"], "inner").groupBy(CONTENT).agg(entries)
    )
    return lookup_join(texts, matches, [CONTENT])


def group_missing_keys_by_text(
    keys: np.ndarray, is_missing: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Return the missing keys per text. `lengths` gives each text's number of consecutive keys."""
    offsets = np.append(0, np.cumsum(run_sums(is_missing, lengths)))
    return pa.ListArray.from_arrays(offsets, keys[is_missing])


def build_tail_lookup(tail_entries: pa.Array) -> SortedArrays:
    """Flatten the `TAIL_ENTRIES` of a batch of texts into one lookup table sorted by key."""
    keys, values = tail_entries.flatten().flatten()
    return sort_by_key(keys.to_numpy(), values.to_numpy())
