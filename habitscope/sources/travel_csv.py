"""Read and profile the raw travel tables, delivered as one CSV dataset per table and origin."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from habitscope.operators.cleaning import profile_columns
from habitscope.operators.combine import ORIGIN, TEST, TRAIN, union_by_name
from habitscope.session import run_concurrently
from habitscope.sources.csv_files import read_csv_origins
from habitscope.sources.schemas import NON_FEATURE_COLUMNS, TABLE_SCHEMAS

TRAVEL_TABLES = (
    "travel_actions",
    "order_history",
    "user_comments",
    "user_profiles",
    "order_future",
)
# Tables with text columns that may contain line breaks.
MULTILINE_TABLES = ("order_history", "user_comments", "user_profiles")


def get_csv_paths(csv_dir: str, table_name: str) -> dict[str, str]:
    """Return a table's CSV paths by origin: `<table_name>_train.csv` and `<table_name>_test.csv`."""
    return {origin: f"{csv_dir}/{table_name}_{origin}.csv" for origin in (TRAIN, TEST)}


def read_csv_tables(
    spark: SparkSession,
    csv_dir: str,
    table_names: Sequence[str] = TRAVEL_TABLES,
    multiline_tables: Collection[str] = MULTILINE_TABLES,
) -> dict[str, DataFrame]:
    """Read and union each table's training and test datasets using its declared column types.

    Only `multiline_tables` may contain line breaks within a value. Their files are not splittable
    (one task per file), so supply a large table as a directory of files.
    """

    def read_csv_table(table_name: str) -> DataFrame:
        paths = get_csv_paths(csv_dir, table_name)
        if table_name not in NON_FEATURE_COLUMNS:
            return read_csv_origins(
                spark,
                paths,
                TABLE_SCHEMAS[table_name],
                multiline=table_name in multiline_tables,
            )
        non_feature_schema = {
            name: TABLE_SCHEMAS[table_name][name]
            for name in NON_FEATURE_COLUMNS[table_name]
        }
        return read_csv_origins(spark, paths, non_feature_schema, other_type="double")

    return dict(zip(table_names, run_concurrently(spark, read_csv_table, table_names)))


def profile_csv_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls, distinct values and characters per table, origin and column."""
    profiles = union_by_name(
        profile_columns(df, by=[ORIGIN]).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return profiles.withColumnRenamed("missing_count", "null_count").drop("is_constant")
