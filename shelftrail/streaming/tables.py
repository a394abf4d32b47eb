"""Parquet sink tables for streaming micro-batches.

Each batch writes its own ``batch=<id>`` partition and reads only earlier ones. Spark replays an interrupted
batch with the same ID, so the replay overwrites the same partition and writes are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct

from shelftrail.operators.dedup import first_per_key
from shelftrail.operators.skew import join_lookup
from shelftrail.sources import files
from shelftrail.sources.parquet import (
    to_nullable_schema,
    read_partitions,
    write_parquet,
)


class BatchTable:
    """A Parquet table partitioned by batch ID."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = to_nullable_schema(schema)
        self._with_batch = to_nullable_schema(f"{schema}, batch bigint")
        self._hint = f"{path}/_last_batch"

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows, overwriting any previous attempt."""
        write_parquet(
            df.select(self.schema.names).to(self.schema), self._folder(batch_id)
        )
        files.write_hint(self.spark, self._hint, batch_id)

    def batches(self, first_id: int, last_id: int) -> DataFrame:
        """Read batches ``first_id`` through ``last_id`` inclusive, with the ``batch`` column."""
        partition_dirs = [
            self._folder(batch_id) for batch_id in range(max(first_id, 0), last_id + 1)
        ]
        return read_partitions(self.spark, self.path, partition_dirs, self._with_batch)

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single batch. A negative ID returns no rows."""
        return self.batches(batch_id, batch_id).drop("batch")

    def last_batch(self) -> int:
        """Return the ID of the latest fully written batch, or -1 if there is none.

        Search forward from the ID in the hint file. All partitions are listed only if there is no valid hint.
        """
        batch_id = files.read_hint(self.spark, self._hint)
        if batch_id is not None and self._is_whole(batch_id):
            while self._is_whole(batch_id + 1):
                batch_id += 1
            return batch_id
        success_markers = files.find(self.spark, self.path, "batch=*/_SUCCESS")
        return max(
            (
                int(marker.rpartition("=")[2].partition("/")[0])
                for marker in success_markers
            ),
            default=-1,
        )

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self.as_of(self.last_batch())

    def as_of(self, batch_id: int) -> DataFrame:
        """Return a snapshot of the table just after the given batch."""
        return self.batches(0, batch_id).drop("batch")

    def _is_whole(self, batch_id: int) -> bool:
        return files.exists(self.spark, f"{self._folder(batch_id)}/_SUCCESS")

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


class UpsertTable(BatchTable):
    """A merge-on-read table. Each batch writes only changed rows, and reads return the latest row per key.

    Every ``FULL_COPY_EVERY`` batches a full snapshot is written instead, so a read never scans more
    partitions than that and older ones may be expired.
    """

    FULL_COPY_EVERY = 32

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. Keys must be unique in ``updates_df``."""
        if batch_id > 0 and batch_id % self.FULL_COPY_EVERY == 0:
            new_versions_df = updates_df.select(self.schema.names).withColumn(
                "batch", lit(batch_id)
            )
            updates_df = self._newest(
                new_versions_df.unionByName(self._versions(batch_id - 1))
            )
        self.write(updates_df, batch_id)

    def as_of(self, batch_id: int) -> DataFrame:
        return self._newest(self._versions(batch_id))

    def with_stored(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Add a ``stored`` struct with each key's row before the given batch, or null for new keys.

        Other keys are filtered out during the scan, so a small batch shuffles only its own keys.
        """
        versions_df = self._versions(batch_id - 1)
        if batch_id > 0:
            versions_df = join_lookup(
                versions_df, df.select(self.keys).distinct(), self.keys
            )
        stored_df = self._newest(versions_df).select(self.schema.names)
        return df.join(
            stored_df.select(*self.keys, struct(*stored_df.columns).alias("stored")),
            self.keys,
            "left",
        )

    def _versions(self, batch_id: int) -> DataFrame:
        return self.batches(batch_id - batch_id % self.FULL_COPY_EVERY, batch_id)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return first_per_key(versions_df, self.keys, [desc("batch")]).drop("batch")


class ProvisionalAppendTable(BatchTable):
    """An append-only table whose latest rows may still change.

    Provisional rows are flagged with ``is_open``. Each batch carries them forward until they are finalized.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path, f"{schema}, is_open boolean")

    def left_open(self, batch_id: int) -> DataFrame:
        """Return the previous batch's provisional rows, which the given batch must carry forward."""
        return self.batch(batch_id - 1).filter("is_open").drop("is_open")

    def append(self, df: DataFrame, is_final: Column, batch_id: int) -> None:
        """Write new and carried-forward rows. A row stays provisional unless ``is_final`` is true."""
        self.write(df.withColumn("is_open", ~is_final.eqNullSafe(True)), batch_id)

    def as_of(self, batch_id: int) -> DataFrame:
        is_current = ~col("is_open") | (col("batch") == batch_id)
        return self.batches(0, batch_id).filter(is_current).drop("is_open", "batch")
