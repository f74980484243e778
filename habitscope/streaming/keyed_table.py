"""A Parquet table with upserts by key, applied exactly once per batch ID."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from habitscope.operators.combine import union_by_name
from habitscope.operators.joins import LookupTable
from habitscope.operators.ordering import tail_per_key
from habitscope.storage import list_stored_tables, write_attempt

BUCKET = "_bucket"
BUCKETS = 4096

_BATCH = "_batch"


def bucket_by_key(df: DataFrame, key: str, *partition_by: str) -> DataFrame:
    """Add the key's `BUCKET` column and sort each file by it to enable Parquet data skipping."""
    return df.withColumn(BUCKET, _bucket_id(key)).sortWithinPartitions(
        *partition_by, BUCKET
    )


def filter_matching_rows(
    stored_df: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Semi-join rows stored with `bucket_by_key` to `keys_df`, reading only matching buckets."""
    lookup = LookupTable.of(keys_df.distinct())
    buckets = [
        bucket
        for (bucket,) in lookup.table.select(_bucket_id(key)).distinct().collect()
    ]
    return lookup.attach_to(
        stored_df.filter(_is_in_buckets(buckets)), keys_df.columns, "left_semi"
    )


def _bucket_id(key: str) -> Column:
    return pmod(xxhash64(key), lit(BUCKETS)).cast("int")


def _is_in_buckets(buckets: Sequence[int]) -> Column:
    """Build the filter as one SQL expression, since `isin` would make a JVM call per bucket."""
    return expr(f"{BUCKET} IN ({', '.join(map(str, buckets)) or 'NULL'})")


class KeyedTable:
    """A merge-on-read table with one current row per key.

    Each batch writes only its changed rows, and reads select the latest row per key. After
    `snapshot_every` writes, a batch writes a full snapshot to keep reads cheap. The directories are
    `snapshots/<batch_id>` and `changes/<previous snapshot's batch_id>/<batch_id>`. Those superseded
    by a newer snapshot are never read again; this class never rewrites or deletes files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType,
        snapshot_every: int = 20,
    ) -> None:
        self._spark = spark
        self._path = path
        self._keys = keys
        self._stored_schema = StructType(list(schema.fields))
        self._stored_schema.add(_BATCH, "long").add(BUCKET, "integer")
        self._snapshot_every = snapshot_every

    def has_batch(self, batch_id: int) -> bool:
        _, batch_paths = self._live_writes()
        return any(committed_id >= batch_id for committed_id in batch_paths)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by a semi-join with `matching`.

        `matching` must include the first key column, which is the bucketing key.
        """
        _, batch_paths = self._live_writes()
        df = self._scan(batch_paths)
        if matching is not None:
            df = filter_matching_rows(df, matching, self._keys[0])
        return (self._newest(df) if len(batch_paths) > 1 else df).drop(_BATCH, BUCKET)

    def upsert(self, updates_df: DataFrame, batch_id: int) -> bool:
        """Upsert `updates_df` (one row per key). Return False if the batch is already committed."""
        if self.has_batch(batch_id):
            return False
        df = updates_df.withColumn(_BATCH, lit(batch_id).cast("long"))
        snapshot, batch_paths = self._live_writes()
        subdir = f"changes/{snapshot}"
        if len(batch_paths) >= self._snapshot_every:
            df = self._newest(union_by_name([self._scan(batch_paths), df]))
            subdir = "snapshots"
        write_attempt(
            bucket_by_key(df, self._keys[0]), f"{self._path}/{subdir}/{batch_id}"
        )
        return True

    def _live_writes(self) -> tuple[str, dict[int, str]]:
        """Return the latest snapshot's name, and paths by batch ID for it and later deltas."""
        snapshots = list_stored_tables(self._spark, f"{self._path}/snapshots")
        latest_snapshot = max(snapshots, key=int, default="start")
        batch_paths = list_stored_tables(
            self._spark, f"{self._path}/changes/{latest_snapshot}"
        )
        if snapshots:
            batch_paths[latest_snapshot] = snapshots[latest_snapshot]
        return latest_snapshot, {
            int(batch_id): path for batch_id, path in batch_paths.items()
        }

    def _scan(self, batch_paths: Mapping[int, str]) -> DataFrame:
        return self._spark.read.schema(self._stored_schema).parquet(
            *batch_paths.values()
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return tail_per_key(df, self._keys, [_BATCH], 1, "_age").drop("_age")


def upsert_writer(aggregated_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Return a writer that keeps `table` in sync with a streaming aggregation."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, batch_id):
            # This batch is a replay after a restart. Spark must evaluate it to commit its state.
            batch_df.write.format("noop").mode("append").save()

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
