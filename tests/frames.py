"""Helpers for creating, collecting and inspecting small test DataFrames."""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from habitscope.session import BROADCAST_BYTES, MIN_SLICE_ROWS
from habitscope.sources.reports import create_report_df
from habitscope.sources.schemas import TABLE_SCHEMAS


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through the large-table code paths: sliced windows and salted joins."""
    settings = {
        MIN_SLICE_ROWS.key: "1",
        BROADCAST_BYTES.key: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], **columns: str
) -> DataFrame:
    return create_report_df(spark, rows, columns)


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling omitted columns with null."""
    columns = TABLE_SCHEMAS[table_name]
    return create_report_df(
        spark, ([row.get(column) for column in columns] for row in rows), columns
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in sorted order, nulls last."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def apply_column_function(
    spark: SparkSession, column_fn, values: Sequence, dtype: str
) -> list:
    """Apply a column function to each value and collect the results."""
    result: Column = column_fn(col("value"))
    return [
        row[0]
        for row in create_df(spark, zip(values), value=dtype).select(result).collect()
    ]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def is_jit_compilable(executed_df: DataFrame) -> bool:
    """Return whether all generated methods of a collected DataFrame fit the JIT size limit."""
    with redirect_stdout(io.StringIO()) as output:
        executed_df.explain("codegen")
    return (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", output.getvalue()))) < 8_000
    )


@contextmanager
def counting_rows_read(spark: SparkSession, path: str) -> Iterator[list[int]]:
    """Yield a list, filled on exit with the row count of each scan of `path` in any job."""

    def iter_scala_seq(seq) -> Iterator:
        return (seq.apply(index) for index in range(seq.size()))

    def get_finished_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return iter_scala_seq(status_store.executionsList().reverse())

    status_store = spark._jsparkSession.sharedState().statusStore()
    row_counts = []
    baseline_id = next(
        (execution.executionId() for execution in get_finished_executions()), -1
    )
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield row_counts
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    execution_ids = (execution.executionId() for execution in get_finished_executions())
    for execution_id in takewhile(
        lambda execution_id: execution_id > baseline_id, execution_ids
    ):
        matches = re.findall(
            r"(\d+) -> ([\d,]+)\|",
            status_store.executionMetrics(execution_id).mkString("", "|", "|"),
        )
        metric_values = {
            int(metric_id): int(value.replace(",", "")) for metric_id, value in matches
        }
        for node in iter_scala_seq(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan") and path in node.desc():
                row_metrics = (
                    metric
                    for metric in iter_scala_seq(node.metrics())
                    if metric.name() == "number of output rows"
                )
                row_counts.append(
                    metric_values.get(next(row_metrics).accumulatorId(), 0)
                )


@contextmanager
def counting_bytes_shuffled(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list, filled on exit with the shuffle write bytes of each stage in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    shuffle_bytes = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield shuffle_bytes
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    shuffle_bytes.extend(
        status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )
