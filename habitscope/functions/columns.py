"""Helpers for building and aliasing column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, explode, from_json, lit


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def passthrough_columns(names: Iterable[str]) -> dict[str, Column]:
    """Map each column name to its unmodified column."""
    return {name: col(name) for name in names}


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal from one JSON string, avoiding one JVM expression per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def map_literal(values: Mapping[str, object], value_type: str) -> Column:
    """Build a map literal with string keys from one JSON string, like `array_literal`."""
    return from_json(lit(json.dumps(dict(values))), f"map<string, {value_type}>")


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap a `select` expression in a single-row generator to block predicate pushdown.

    Spark pushes a filter through a projection by inlining the projected expression at every
    reference. It cannot push a filter through a generator.
    """
    return explode(array(value))
