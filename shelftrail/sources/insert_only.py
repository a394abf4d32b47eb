"""Insert-only Parquet tables, such as a fact table and its dimensions."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from shelftrail.operators.incremental import filter_new_rows
from shelftrail.sources import files
from shelftrail.sources.parquet import (
    to_nullable_schema,
    read_partitions,
    read_parquet,
    write_parquet,
)

DayRange = tuple[datetime.date, datetime.date]


class InsertOnlyTable:
    """A plain Parquet table with one row per key, partitioned by ``day`` if it has that column.

    A load appends only keys that are not in the table yet, so retrying a partially written load
    inserts exactly the missing rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = to_nullable_schema(schema)
        self.key = key

    def read(self, day_range: DayRange | None = None) -> DataFrame:
        """Read all rows, or only those in the inclusive ``day_range``, without listing other partitions' files."""
        if day_range is None:
            return read_parquet(self.spark, self.path, self.schema)
        start, end = (day.isoformat() for day in day_range)
        partition_dirs = files.find(self.spark, self.path, "day=*")
        selected_dirs = [
            path for path in partition_dirs if start <= path.rpartition("=")[2] <= end
        ]
        return read_partitions(self.spark, self.path, selected_dirs, self.schema)

    def unseen(self, df: DataFrame, day_range: DayRange | None = None) -> DataFrame:
        """Return the rows whose key is non-null and not in the table yet; ``day_range`` must cover all of ``df``."""
        return filter_new_rows(df, self.read(day_range), self.key)

    def insert_unseen(self, df: DataFrame, day_range: DayRange | None = None) -> None:
        """Append the rows returned by :meth:`unseen`. Keys must be unique within ``df``."""
        new_rows = self.unseen(df, day_range).select(self.schema.names)
        partition_by = ["day"] if "day" in self.schema.names else []
        is_single_day = day_range is not None and day_range[0] == day_range[1]
        write_parquet(
            new_rows,
            self.path,
            partition_by,
            mode="append",
            rebalance=not is_single_day,
        )
