"""String expressions for missing-value markers, tag lists and pattern matching."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    ltrim,
    regexp_count,
    right,
    split,
    when,
)

# The missing-value marker and tag delimiter used in the logs.
MISSING_MARKER = "-"
TAG_SEPARATOR = "$"


def missing_to_null(text: Column) -> Column:
    """Replace the missing-value marker and empty strings with null."""
    return when((text != MISSING_MARKER) & (text != ""), text)


def split_tags(text: Column) -> Column:
    """Split a string into its non-empty tags, preserving order; null for null input."""
    return array_remove(split(text, re.escape(TAG_SEPARATOR)), "")


def has_tags(text: Column) -> Column:
    """Check whether `split_tags` would return any tags, without splitting the string."""
    return ltrim(text, lit(TAG_SEPARATOR)) != ""


def string_suffix(text: Column, length: int) -> Column:
    """Return the last `length` characters, or the whole string if it is shorter."""
    return right(text, lit(length))


def count_occurrences(text: Column, substring: str) -> Column:
    """Count non-overlapping occurrences of a literal substring, scanning left to right."""
    return regexp_count(text, lit(re.escape(substring))).cast("bigint")
