"""Ordinal encoding of categorical columns, fitted once and applied to any DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import NumericType

from habitscope.operators.joins import LookupTable
from habitscope.operators.reshape import to_long_with_placeholders
from habitscope.operators.windows import with_row_number
from habitscope.storage import materialize

_CODE_BITS = {"tinyint": 7, "smallint": 15, "int": 31, "bigint": 63}


class CategoryDictionary:
    """Ordinal encoder that maps each column's values to their 0-based sorted rank, with null last.

    `table` has the columns column_name, code, category and event_count. Strings sort by code point
    and numbers by value.
    """

    def __init__(self, lookup: LookupTable) -> None:
        self._lookup = lookup

    @property
    def table(self) -> DataFrame:
        return self._lookup.table

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        path: str | None = None,
        events: Column | int = 1,
    ) -> CategoryDictionary:
        """Fit the codes for all columns in a single scan, and write them to `path` if given.

        `events` is the number of events each row represents.
        """
        string_exprs = {name: col(name).cast("string") for name in columns}
        weighted_df = df.withColumn("_events", lit(events))
        # The placeholder rows ensure that null gets a code even in columns with no nulls.
        long_df = to_long_with_placeholders(
            weighted_df, ["_events"], string_exprs, "column_name", "category"
        )
        counts = long_df.groupBy("column_name", "category").agg(
            coalesce(F.sum("_events"), lit(0)).alias("event_count")
        )

        numeric_cols = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        numeric_value = when(
            col("column_name").isin(numeric_cols), col("category").cast("double")
        )
        sortable_df = materialize(counts).withColumn("number", numeric_value)
        ranked_df = with_row_number(
            sortable_df, ["column_name"], ["number", "category"], "code"
        )
        codes_df = ranked_df.select(
            "column_name", col("code").cast("int"), "category", "event_count"
        )
        return cls(LookupTable.of(codes_df, path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryDictionary:
        return cls(LookupTable.read(spark, path))

    def save(self, path: str) -> None:
        self.table.write.parquet(path)

    def has_same_codes(self, other: CategoryDictionary, columns: Sequence[str]) -> bool:
        left, right = (
            dictionary.table.filter(col("column_name").isin(*columns)).drop(
                "event_count"
            )
            for dictionary in (self, other)
        )
        return left.exceptAll(right).union(right.exceptAll(left)).isEmpty()

    def encode(
        self, df: DataFrame, columns: Sequence[str], data_type: str = "int"
    ) -> DataFrame:
        """Replace the columns' values with their codes. Unseen values get the code for null."""
        missing_df = self.table.filter(col("category").isNull()).select(
            "column_name", "code"
        )
        missing_codes = dict(missing_df.collect())
        unfitted_cols = [column for column in columns if column not in missing_codes]
        if unfitted_cols:
            raise ValueError(f"The dictionary was not fitted on {unfitted_cols}")
        for column in columns:
            if missing_codes[column] >> _CODE_BITS[data_type]:
                raise ValueError(
                    f"{column} has too many categories for codes of type {data_type}"
                )

        for column in columns:
            code_lookup = self._lookup.part(
                col("column_name") == column,
                _category=col("category"),
                _code=col("code"),
            )
            keyed_df = df.withColumn("_category", col(column).cast("string"))
            code = coalesce("_code", lit(missing_codes[column])).cast(data_type)
            df = code_lookup.attach_to(keyed_df, ["_category"]).select(
                *(code.alias(name) if name == column else name for name in df.columns)
            )
        return df
