"""Binary indicator and binning expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import when


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def scoped_flag(condition: Column, scope: Column) -> Column:
    """Return a 0/1 flag for rows where `scope` is true, and null otherwise."""
    return when(scope, flag(condition))


def bin_index(value: Column, edges: Sequence[Column], lower_bound: float = 0) -> Column:
    """Return the value's 0-based index in the bins (lower_bound, e0], (e0, e1], ...

    Values at or below `lower_bound` return null. Duplicate edges resolve to the lowest bin.
    """
    return when(value > lower_bound, sum(flag(edge < value) for edge in edges))
