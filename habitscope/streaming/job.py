"""Common support for streaming jobs. None uses a watermark, because late data is never dropped.

A job stores its checkpoint and output table under one directory. When restarted with the same
directory, it resumes from the checkpoint without losing rows or applying a batch twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_start_lock = Lock()


@dataclass(frozen=True)
class StreamingJob:
    """A configured stream writer and a function that reads its output table.

    With `large_state`, state is stored off-heap in RocksDB, unless the session already configures
    a state store provider.
    """

    writer: DataStreamWriter
    folder: str
    read: Callable[[], DataFrame]
    large_state: bool = False

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with `DataStreamWriter.trigger` arguments, such as `processingTime`."""
        writer = self.writer.option("checkpointLocation", f"{self.folder}/progress")
        writer = writer.trigger(**trigger) if trigger else writer
        conf = SparkSession.active().conf
        # A query copies the session config on start, so the config can be restored immediately.
        with _start_lock:
            if not self.large_state or conf.get(STATE_STORE, None):
                return writer.start()
            conf.set(STATE_STORE, ROCKSDB)
            try:
                return writer.start()
            finally:
                conf.unset(STATE_STORE)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()
