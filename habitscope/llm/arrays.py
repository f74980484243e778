"""NumPy building blocks for the work inside one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Distinct keys that a task gathers before it hands their counts on: 32 MB.
MAX_BUFFERED_KEYS = 2_000_000

# Keys in rising order, and a value for each.
SortedArrays = tuple[np.ndarray, np.ndarray]


def splitmix64_hash(keys: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers: the finaliser of SplitMix64."""
    mixed = keys.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these lengths begins."""
    return np.cumsum(lengths) - lengths


def run_positions(lengths: np.ndarray) -> np.ndarray:
    """Each element's position within its run."""
    return np.arange(lengths.sum()) - np.repeat(run_starts(lengths), lengths)


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """The number of the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each run of values, in 64 bits; 0 for an empty run."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(
        values, run_starts(lengths)[filled], dtype=sums.dtype
    )
    return sums


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default
) -> np.ndarray:
    """The value of each wanted key, by binary search in the sorted `keys`."""
    if not len(keys):
        return np.full(len(wanted), default, values.dtype)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[places] == wanted, values[places], default)


def sort_by_key(keys: np.ndarray, values: np.ndarray) -> SortedArrays:
    """The two arrays that `find_sorted` reads. Runs that are sorted already are only merged."""
    order = np.argsort(keys, kind="stable")
    return keys[order], values[order]


class KeyCounts(NamedTuple):
    """Distinct keys in rising order, and how often each occurred."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> KeyCounts:
        return cls(*np.unique(keys, return_counts=True))

    @classmethod
    def merged(cls, parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> KeyCounts:
        """The sum of one or more (keys, counts) pairs."""
        keys, counts = sort_by_key(*map(np.concatenate, zip(*parts)))
        is_first = np.ones(len(keys), bool)
        is_first[1:] = keys[1:] != keys[:-1]
        return cls(keys[is_first], np.add.reduceat(counts, np.flatnonzero(is_first)))


def merge_key_counts(
    parts: Iterable[KeyCounts], limit: int = MAX_BUFFERED_KEYS
) -> Iterator[KeyCounts]:
    """Merge a stream of tallies into fewer, holding about `limit` keys at a time."""
    waiting: list[KeyCounts] = []
    for part in parts:
        waiting.append(part)
        if sum(len(tally.keys) for tally in waiting) >= limit:
            waiting = [KeyCounts.merged(waiting)]
            if len(waiting[0].keys) >= limit // 2:
                yield waiting.pop()
    if waiting:
        yield KeyCounts.merged(waiting)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the sets of each pair of indexes. `roots` holds the least index of each one's set."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(higher := roots[roots], roots):
            roots[:] = higher
