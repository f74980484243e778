"""Document table column names, and helpers for dropping rejected or duplicate rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import min_by, struct, to_json, xxhash64

from habitscope.operators.joins import LookupTable, lookup_join

DOC_ID = "doc_id"
TEXT = "text"
LANG = "lang"
SOURCE = "source"
CONTENT = "content_hash"

_KEYS = (DOC_ID, CONTENT)


def content_hash(*columns: str) -> Column:
    """Hash the columns a filter depends on, to distinguish rows with duplicate or null ids."""
    return xxhash64(*columns).alias(CONTENT)


def drop_rejected_documents(
    df: DataFrame, rejected_df: DataFrame, hash_expr: Column
) -> DataFrame:
    """Drop documents whose id and content hash appear in `rejected_df`, preserving all columns.

    Document text is shuffled only if the set of rejected keys is too large to broadcast.
    """
    keyed_df = _to_keyed_rows(df, hash_expr)
    rejected_keys_df = rejected_df.select(*_KEYS)
    return lookup_join(
        keyed_df, rejected_keys_df, _KEYS, "left_anti", null_safe=True
    ).select("row.*")


def deduplicate_documents(
    df: DataFrame, duplicate_keys_df: DataFrame, hash_expr: Column
) -> DataFrame:
    """Deduplicate the documents whose id and content hash appear in `duplicate_keys_df`.

    Only matching rows are grouped. The row to keep is chosen by value, independent of row order.
    """
    lookup = LookupTable.of(duplicate_keys_df.select(*_KEYS))
    keyed_df = _to_keyed_rows(df, hash_expr)
    if lookup.table.isEmpty():
        return df
    unique_df = lookup.attach_to(keyed_df, _KEYS, "left_anti", null_safe=True)
    duplicates_df = lookup.attach_to(keyed_df, _KEYS, "left_semi", null_safe=True)
    deduped_df = duplicates_df.groupBy(*_KEYS).agg(
        min_by("row", xxhash64(to_json("row")))
    )
    return unique_df.union(deduped_df).select("row.*")


def _to_keyed_rows(df: DataFrame, hash_expr: Column) -> DataFrame:
    return df.select(DOC_ID, hash_expr, struct("*").alias("row"))
