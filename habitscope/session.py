"""Spark session setup, library configuration and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


@dataclass(frozen=True)
class IntSetting:
    """An integer setting read from the Spark session configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum uncompressed size at which a lookup table is broadcast instead of shuffled.
BROADCAST_BYTES = IntSetting("spark.habitscope.broadcastBytes", 64 * 1024 * 1024)
# Minimum rows per slice of a skewed group, unless that exceeds a quarter of the table.
MIN_SLICE_ROWS = IntSetting("spark.habitscope.minSliceRows", 10_000)
# Maximum number of independent jobs, such as per-fold model fits, submitted concurrently.
CONCURRENT_JOBS = IntSetting("spark.habitscope.concurrentJobs", 8)
# Memory budget per core for the rows cached by concurrent tree model fits.
FIT_BYTES_PER_CORE = IntSetting("spark.habitscope.fitBytesPerCore", 512 * 1024 * 1024)


def build_session(
    app_name: str = "habitscope",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. The library also works with any caller-provided session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # A single feature table generates more classes than the default codegen cache holds.
            "spark.sql.codegen.cache.maxEntries": "1000",
            # Recording a Python call site per expression makes wide plans slow to build.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Return `job(item)` for each item, submitting the Spark jobs concurrently from a thread pool."""
    with ThreadPoolExecutor(max_workers or CONCURRENT_JOBS.get(spark)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def compute_once(compute: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that calls `compute` on first use and caches the result."""
    lock, cached_compute = Lock(), cache(compute)

    def get_result() -> Result:
        with lock:
            return cached_compute()

    return get_result
