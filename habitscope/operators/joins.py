"""Many-to-one joins with skew handling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import NumericType, StructType

from habitscope.functions.columns import alias_columns, null_to_zero
from habitscope.operators.skew import salt_count
from habitscope.session import BROADCAST_BYTES
from habitscope.storage import stored_bytes, write_scratch

_SALT = "_salt"
# A generous upper bound on Parquet compression for distinct rows. Files that fit the broadcast
# threshold even at this ratio need no scan to estimate their in-memory size.
_MAX_COMPRESSION_RATIO = 256


@dataclass(frozen=True)
class LookupTable:
    """A materialized, size-checked lookup table for joining to skewed data.

    It is broadcast only if its uncompressed size fits in `BROADCAST_BYTES`. Otherwise it uses a
    shuffle join, with hot keys salted to spread their rows across tasks.
    """

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, path: str | None = None) -> LookupTable:
        """Write `df` to `path`, or to scratch storage, and read it back as a lookup table."""
        if path is None:
            path = write_scratch(df)
        else:
            df.write.parquet(path)
        return cls.read(df.sparkSession, path, df.schema)

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> LookupTable:
        """Read a Parquet table and check whether it is small enough to broadcast."""
        df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
        disk_bytes = stored_bytes(spark, path)
        threshold = BROADCAST_BYTES.get(spark)
        is_tiny = disk_bytes * _MAX_COMPRESSION_RATIO <= threshold
        return cls(
            df,
            is_tiny
            or (disk_bytes <= threshold and _estimate_memory_bytes(df) <= threshold),
        )

    def part(
        self, condition: Column, *columns: str, **named_exprs: Column
    ) -> LookupTable:
        """Filter and project the table, reusing the existing broadcast decision."""
        return replace(
            self,
            table=self.table.filter(condition).select(
                *columns, *alias_columns(named_exprs)
            ),
        )

    def attach_to(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        null_safe: bool = False,
    ) -> DataFrame:
        """Join `df` to the lookup table; `how` is 'left', 'inner', 'left_semi' or 'left_anti'."""
        if self.is_small:
            return equi_join(df, broadcast(self.table), keys, how, null_safe)
        return salted_join(df, self.table, keys, how, null_safe)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Run a shuffle join, salting each hot key of `df` according to its row count.

    `df` is evaluated several times, so pass a plain scan or a materialized DataFrame.
    """
    num_salts = salt_count(df, keys)
    if num_salts is None:
        return equi_join(df, lookup_df, keys, how, null_safe)
    # Salting by input partition ID spreads even identical rows and is stable across task retries.
    salted_df = df.withColumn(_SALT, spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        _SALT, explode(sequence(lit(0), num_salts - 1))
    )
    return equi_join(salted_df, replicated_df, [*keys, _SALT], how, null_safe).drop(
        _SALT
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a lookup table with one row per key."""
    return LookupTable.of(lookup_df).attach_to(df, keys, how, null_safe)


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is null or has no match in `other`."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_anti")


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on `keys`, preserving the left column order. If `null_safe`, null keys match."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) if null_safe else col(key) == col(right_key)
        for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def left_join_all(
    spine_df: DataFrame, dfs: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left-join `dfs` to `spine_df`. Assumes one row per key in every input, and so no key skew."""
    return reduce(lambda acc, df: acc.join(df, list(keys), "left"), dfs, spine_df)


def _estimate_memory_bytes(df: DataFrame) -> int:
    """Estimate in-memory size as 8 bytes per row and per field, plus non-numeric value lengths."""
    non_numeric_cols = [
        f.name for f in df.schema if not isinstance(f.dataType, NumericType)
    ]
    lengths = (
        null_to_zero(octet_length(col(name).cast("string")))
        for name in non_numeric_cols
    )
    row_bytes = sum(lengths, lit(8 * (len(df.columns) + 1)))
    return df.agg(null_to_zero(F.sum(row_bytes))).first()[0]
