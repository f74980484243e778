"""Exactly-once ingestion of text log shards as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from habitscope.sources.event_log import PART, triage_lines
from habitscope.sources.tables import FILES_PER_BATCH
from habitscope.sources.text_files import stream_lines, without_carriage_returns
from habitscope.streaming.job import StreamingJob


def ingest_log(lines: DataFrame, output_dir: str) -> StreamingJob:
    """Append valid lines to an event table and quarantine invalid lines with a reason.

    Both outputs are partitions of one file sink, `<output_dir>/table`, so each batch is parsed once
    and committed atomically. Use `stored_events` and `quarantined_lines` to separate them.
    """
    parsed_df = triage_lines(lines)
    path = f"{output_dir}/table"
    spark = lines.sparkSession
    writer = (
        parsed_df.writeStream.format("parquet").partitionBy(PART).option("path", path)
    )
    return StreamingJob(
        writer, output_dir, lambda: spark.read.schema(parsed_df.schema).parquet(path)
    )


def ingest_files(
    spark: SparkSession,
    source: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingJob:
    """Build an `ingest_log` job that watches a directory for UTF-8 text shards."""
    lines = without_carriage_returns(stream_lines(spark, source, files_per_batch))
    return ingest_log(lines, output_dir)
