"""Intermediate and reusable tables on the cluster's shared file system.

Lineage is truncated by writing Parquet under `spark.checkpoint.dir`, so losing an executor only
reruns its active tasks. This module never overwrites or deletes a caller-supplied path.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch: ContextVar[list[str]] = ContextVar("scoped_scratch")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Local mode falls back to a temp directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="habitscope-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/habitscope/{prefix}-{uuid.uuid4().hex}"


def get_persistent_dir(spark: SparkSession) -> str:
    """Like `get_shared_dir`, but stable across applications in local mode too."""
    if spark.conf.get(CHECKPOINT_SETTING, None) or not _is_local(spark):
        return get_shared_dir(spark)
    return tempfile.gettempdir()


def write_scratch(rows: DataFrame) -> str:
    """Write the rows to a new scratch directory that is deleted when the application exits."""
    return write_scratch_with(rows.sparkSession, rows.write.parquet)


def write_scratch_with(spark: SparkSession, write_fn: Callable[[str], None]) -> str:
    """Like `write_scratch`, but for any function that writes to a path."""
    path = new_shared_path(spark, "scratch")
    write_fn(path)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    _scoped_scratch.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this thread wrote inside the block.

    Streaming jobs need this around each micro-batch, because the application may never exit.
    """
    scratch_paths: list[str] = []
    token = _scoped_scratch.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = _get_filesystem_and_path(spark, path)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query inside the block.

    Otherwise shuffle files from every step accumulate until the driver runs garbage collection.
    The setting applies to the whole session while the block is active.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to scratch Parquet and read them back, so they are computed only once."""
    return rows.sparkSession.read.schema(rows.schema).parquet(write_scratch(rows))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but preserves partitioning and row order within partitions."""
    sc = rows.sparkSession.sparkContext
    shared_dir = get_shared_dir(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under a path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_unused_path(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path already exists, rather than after hours of processing."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a Parquet table to a new path and read it back."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_once(
    spark: SparkSession,
    path: str,
    build_fn: Callable[[], DataFrame],
    *partition_by: str,
) -> DataFrame:
    """Load the table stored at `path`, building it first if no completed write exists."""
    if is_stored(spark, path):
        return load_stored(spark, path)
    return write_attempt(build_fn(), path, *partition_by)


def is_stored(spark: SparkSession, path: str) -> bool:
    return bool(_list_completed_attempts(spark, path))


def load_stored(spark: SparkSession, path: str) -> DataFrame:
    """Load the latest completed write attempt at `path`."""
    attempts = _list_completed_attempts(spark, path)
    if not attempts:
        raise FileNotFoundError(f"No completely stored table at {path}")
    return spark.read.parquet(attempts[-1])


def write_attempt(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a table to a new subdirectory of `path`, isolated from any interrupted write."""
    return write_table(
        rows, f"{path}/attempt-{time.time_ns()}-{uuid.uuid4().hex}", *partition_by
    )


def list_stored_tables(spark: SparkSession, base_dir: str) -> dict[str, str]:
    """Map each subdirectory name to the path of its latest completed `write_attempt`, if any."""
    attempts = _list_completed_attempts(spark, f"{base_dir}/*")
    return {attempt.split("/")[-2]: attempt for attempt in attempts}


def _is_local(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def _list_completed_attempts(spark: SparkSession, pattern: str) -> list[str]:
    fs, marker_glob = _get_filesystem_and_path(spark, f"{pattern}/attempt-*/_SUCCESS")
    statuses = fs.globStatus(marker_glob) or []
    return sorted(
        status.getPath().toString().removesuffix("/_SUCCESS") for status in statuses
    )


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
