"""Batch and streaming readers for a directory of `<name>.parquet` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_add
from pyspark.sql.streaming import DataStreamReader

from habitscope.functions.numbers import nan_to_null
from habitscope.functions.times import SECONDS_PER_HOUR
from habitscope.sources.schemas import (
    NON_FEATURE_COLUMNS,
    TABLE_SCHEMAS,
    TIME_UNITS_PER_SECOND,
    to_ddl,
)

# Commit a large backlog in multiple micro-batches to limit reprocessing after an interruption.
FILES_PER_BATCH = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, replacing NaN with null.

    Uses the declared schema, except for externally supplied feature tables, where it is inferred.
    """
    reader = (
        spark.read
        if name in NON_FEATURE_COLUMNS
        else spark.read.schema(to_ddl(TABLE_SCHEMAS[name]))
    )
    return replace_nan_with_null(reader.parquet(f"{data_dir}/{name}.parquet"))


def file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Return a stream reader that processes files of any age in bounded-size micro-batches."""
    # By default Spark silently skips a file that is over a week older than the newest one.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, including files that arrive later."""
    reader = file_stream_reader(spark).schema(to_ddl(TABLE_SCHEMAS[name]))
    # The file source requires a directory or a glob. Use a glob to also support single-file tables.
    return replace_nan_with_null(reader.parquet(f"{data_dir}/{{{name}.parquet}}"))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns({name: nan_to_null(col(name)) for name in float_columns})


def shift_to_local_time(df: DataFrame, utc_offset: float) -> DataFrame:
    """Shift epoch timestamp columns by `utc_offset` hours so derived dates and hours are local."""
    offset_seconds = round(utc_offset * SECONDS_PER_HOUR)
    shifted_columns = {
        name: try_add(name, lit(offset_seconds * units))
        for name, units in TIME_UNITS_PER_SECOND.items()
    }
    return df.withColumns(
        {name: shifted_columns[name] for name in df.columns if name in shifted_columns}
    )
