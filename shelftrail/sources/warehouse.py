"""The warehouse interface for loading staged records, and its Parquet implementation."""

from __future__ import annotations

import uuid
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date
from pyspark.sql.types import StructType

from shelftrail.sources import files
from shelftrail.sources.commits import commit, list_commits

LOAD_MODES = ("append", "replace", "truncate")

_DATE_PARTITION_COLUMN = "created_on"


class Warehouse(Protocol):
    """A collection of named tables with atomic loads."""

    def has_table(self, table: str) -> bool:
        """Return whether the table has at least one committed load."""

    def load(
        self,
        df: DataFrame,
        table: str,
        mode: str = "append",
        load_id: str | None = None,
    ) -> None:
        """Load ``df``, creating the table if needed. Raise on failure.

        'append' adds the rows, 'truncate' empties the table first but keeps its schema, and
        'replace' recreates the table. The load is skipped if its ``load_id`` is already committed.
        """

    def read(self, table: str) -> DataFrame:
        """Read the table's current rows."""

    def read_newest_day(self, table: str) -> DataFrame:
        """Read the rows for the latest ``created_at`` date without fetching other dates."""

    def load_ids(self, table: str) -> set[str]:
        """Return the IDs of the table's committed loads."""


def validate_load_mode(mode: str) -> None:
    """Reject an unknown load mode before anything is written."""
    if mode not in LOAD_MODES:
        raise ValueError(f"unknown load mode {mode!r}; choose from {LOAD_MODES}")


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Match columns by name like an INSERT: fill missing columns with null and reject unknown ones."""
    if unknown_columns := [name for name in df.columns if name not in schema.names]:
        raise ValueError(f"the table has no columns {unknown_columns}")
    null_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in df.columns
    }
    return df.withColumns(null_columns).to(schema)


class ParquetWarehouse:
    """A Parquet-backed warehouse. Each table consists of its latest full load and subsequent appends.

    Loads with a ``created_at`` timestamp are partitioned by its date.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def has_table(self, table: str) -> bool:
        """See :meth:`Warehouse.has_table`."""
        return bool(list_commits(self.spark, f"{self.folder}/{table}"))

    def load(
        self,
        df: DataFrame,
        table: str,
        mode: str = "append",
        load_id: str | None = None,
    ) -> None:
        """See :meth:`Warehouse.load`."""
        validate_load_mode(mode)
        if mode != "replace" and self.has_table(table):
            df = align_to_schema(df, self._last_load(table).schema)
        self._commit(df, table, mode, load_id)

    def append_changed(
        self, batch_df: DataFrame, table: str, load_id: str | None = None
    ) -> None:
        """Append a batch with a different schema, evolving the table schema to match.

        Columns are matched by name: new columns are null in existing rows, columns missing from the batch
        are dropped, and shared columns take the wider type. Existing files are not rewritten.
        """
        existing_df = self._last_load(table)
        shared_columns = [
            name for name in batch_df.columns if name in existing_df.columns
        ]
        widened_df = batch_df.unionByName(
            existing_df.select(shared_columns).limit(0), allowMissingColumns=True
        )
        self._commit(widened_df, table, "change", load_id)

    def read(self, table: str) -> DataFrame:
        """See :meth:`Warehouse.read`."""
        return reduce(_union_with_newer_schema, map(self._scan, self._layouts(table)))

    def read_newest_day(self, table: str) -> DataFrame:
        """See :meth:`Warehouse.read_newest_day`."""
        schema_groups = self._layouts(table)
        active_loads = {
            load_dir for load_dirs in schema_groups for load_dir in load_dirs
        }
        paths = files.find(
            self.spark, f"{self.folder}/{table}", f"*/{_DATE_PARTITION_COLUMN}=[0-9]*"
        )
        partitions = {
            (load, day)
            for load, _, day in (path.rpartition("/") for path in paths)
            if load in active_loads
        }
        latest_day = max((day for _, day in partitions), default=None)

        def scan_latest_day(load_dirs: list[str]) -> DataFrame:
            partition_dirs = [
                f"{load}/{latest_day}"
                for load in load_dirs
                if (load, latest_day) in partitions
            ]
            return (
                self._scan(partition_dirs)
                if partition_dirs
                else self._scan(load_dirs[-1:]).limit(0)
            )

        return reduce(_union_with_newer_schema, map(scan_latest_day, schema_groups))

    def load_ids(self, table: str) -> set[str]:
        """See :meth:`Warehouse.load_ids`."""
        return {
            label.partition("-")[2]
            for label in list_commits(self.spark, f"{self.folder}/{table}")
        }

    def _layouts(self, table: str) -> list[list[str]]:
        """Group the directories of consecutive active loads that share a schema, so each group needs one scan."""
        schema_groups: list[list[str]] = []
        for label, load_dir in self._loads(table).items():
            load_type = label.partition("-")[0]
            if load_type == "append" and schema_groups:
                schema_groups[-1].append(load_dir)
            elif load_type == "change":
                schema_groups.append([load_dir])
            else:
                schema_groups = [[load_dir]]
        return schema_groups

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.option("recursiveFileLookup", "true").parquet(*paths)

    def _loads(self, table: str) -> dict[str, str]:
        loads = list_commits(self.spark, f"{self.folder}/{table}")
        if not loads:
            raise LookupError(f"no table {table!r} in {self.folder}")
        return loads

    def _last_load(self, table: str) -> DataFrame:
        """Read the latest load, which has the table's current schema."""
        return self._scan(list(self._loads(table).values())[-1:])

    def _commit(
        self, df: DataFrame, table: str, load_type: str, load_id: str | None
    ) -> None:
        # A partitioned write of an empty DataFrame would leave no file to record the schema.
        partition_by_date = (
            "created_at",
            "timestamp_ntz",
        ) in df.dtypes and not df.isEmpty()
        output_df = (
            df.withColumn(_DATE_PARTITION_COLUMN, to_date("created_at"))
            if partition_by_date
            else df
        )
        commit(
            output_df,
            f"{self.folder}/{table}",
            f"{load_type}-{load_id or uuid.uuid4().hex}",
            [_DATE_PARTITION_COLUMN] if partition_by_date else [],
        )


def _union_with_newer_schema(older: DataFrame, newer: DataFrame) -> DataFrame:
    return newer.unionByName(older, allowMissingColumns=True).select(newer.columns)
