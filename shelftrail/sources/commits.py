"""Atomic, idempotent Parquet writes.

Overwriting a directory in place loses rows if the job fails midway, and appending to it duplicates them
on a retry. Here every write goes to a new directory ``commit=<number>-<label>`` and is visible only once
Spark has marked it with ``_SUCCESS``. A label is committed at most once and files are immutable,
so readers see a consistent snapshot. A table supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    input_file_name,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelftrail.operators.columns import column
from shelftrail.sources import files
from shelftrail.sources.parquet import (
    MAX_ROWS_PER_FILE,
    to_nullable_schema,
    read_partitions,
    write_parquet,
)

_APPEND_PREFIX = "added."


def list_commits(spark: SparkSession, path: str) -> dict[str, str]:
    """Return a table's completed commits, oldest first, as ``{label: directory}``."""
    commit_dirs = [
        marker.rpartition("/")[0]
        for marker in files.find(spark, path, "commit=*/_SUCCESS")
    ]
    return {_parse_commit_dir(commit_dir)[1]: commit_dir for commit_dir in commit_dirs}


def commit(
    df: DataFrame,
    path: str,
    label: str,
    partition_by: Sequence[str] = (),
    rebalance: bool = True,
) -> None:
    """Write ``df`` as the table's next commit, unless ``label`` is already committed."""
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
        raise ValueError(
            f"a commit label holds only letters, digits, '_', '.' and '-', not {label!r}"
        )
    spark = df.sparkSession
    if label in list_commits(spark, path):
        return
    used_numbers = [
        _parse_commit_dir(commit_dir)[0]
        for commit_dir in files.find(spark, path, "commit=*")
    ]
    number = max(used_numbers, default=0) + 1
    write_parquet(
        df,
        f"{path}/commit={number:09d}-{label}",
        partition_by,
        mode="errorifexists",
        rebalance=rebalance,
    )


def _parse_commit_dir(path: str) -> tuple[int, str]:
    number, _, label = path.rpartition("/commit=")[2].partition("-")
    return int(number), label


class PartitionOverwriteTable:
    """A date-partitioned table where each commit overwrites or appends to the partitions it has rows for.

    The ``partition`` column must be non-null and hold a date or an integer date key.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, partition: str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = to_nullable_schema(schema)
        self.partition = partition

    def labels(self) -> list[str]:
        """Return the labels of the completed commits, oldest first."""
        return list(list_commits(self.spark, self.path))

    def commit(self, df: DataFrame, label: str, rebalance: bool = True) -> None:
        """Overwrite the partitions present in ``df`` under ``label``; repeating a label is a no-op."""
        commit(
            df.select(self.schema.names).to(self.schema),
            self.path,
            label,
            [self.partition],
            rebalance,
        )

    def append(self, df: DataFrame, label: str) -> None:
        """Like :meth:`commit`, but keep existing rows. This is cheap but leaves small files to compact."""
        self.commit(df, _APPEND_PREFIX + label)

    def file_counts(self) -> DataFrame:
        """Return each partition's current ``files`` and ``rows`` counts. Only Parquet footers are read."""
        per_file = self.read().groupBy(self.partition, input_file_name()).count()
        return per_file.groupBy(self.partition).agg(
            count("*").alias("files"), F.sum("count").alias("rows")
        )

    def compact(self) -> None:
        """Rewrite, in one commit, the partitions that have at least twice as many files as their rows require.

        Each partition is salted into one bucket per required file. Even with skew, it ends up below that threshold.
        """
        counts = self.file_counts().withColumn(
            "_needed", ceil(col("rows") / MAX_ROWS_PER_FILE)
        )
        fragmented = (
            counts.filter(col("files") >= 2 * col("_needed"))
            .select(self.partition, "_needed")
            .toArrow()
        )
        if not len(fragmented):
            return
        partitions = self.spark.createDataFrame(fragmented)
        salt = pmod(
            xxhash64(spark_partition_id(), *map(column, self.schema.names)), "_needed"
        )
        salted = (
            self.read_touched(partitions)
            .join(broadcast(partitions), self.partition)
            .withColumn("_part", salt)
        )
        self.commit(
            salted.repartition(self.partition, "_part"),
            f"compacted.{uuid.uuid4().hex}",
            rebalance=False,
        )

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the one just before the commit labelled ``before``."""
        return self.read_commits(
            takewhile(lambda label: label != before, self.labels())
        )

    def read_commits(self, labels: Iterable[str]) -> DataFrame:
        """Read the snapshot produced by applying only the given commits."""
        return self._read(_get_active_partition_dirs(self._date_folders(labels)))

    def read_touched(self, incoming: DataFrame) -> DataFrame:
        """Read the current rows of only the partitions present in ``incoming``."""
        active_dirs = _get_active_partition_dirs(self._date_folders(self.labels()))
        affected_dates = (
            {
                str(date)
                for (date,) in incoming.select(self.partition).distinct().collect()
            }
            if active_dirs
            else ()
        )
        return self._read(
            path for path in active_dirs if path.rpartition("=")[2] in affected_dates
        )

    def superseded(self) -> list[str]:
        """Return the directories that new readers no longer need, for the storage retention policy to expire."""
        partition_dirs = self._date_folders(self.labels())
        return sorted(
            set(partition_dirs) - set(_get_active_partition_dirs(partition_dirs))
        )

    def _date_folders(self, labels: Iterable[str]) -> list[str]:
        commits = list_commits(self.spark, self.path)
        return [
            path
            for label in labels
            for path in files.find(self.spark, commits[label], f"{self.partition}=*")
        ]

    def _read(self, partition_dirs: Iterable[str]) -> DataFrame:
        return read_partitions(self.spark, self.path, list(partition_dirs), self.schema)


def _get_active_partition_dirs(partition_dirs: Iterable[str]) -> list[str]:
    """Given partition directories in commit order, return each date's latest overwrite and subsequent appends."""
    dirs_by_date: dict[str, list[str]] = {}
    for path in partition_dirs:
        date = path.rpartition("=")[2]
        is_append = _parse_commit_dir(path)[1].startswith(_APPEND_PREFIX)
        dirs_by_date[date] = [*(dirs_by_date.get(date, ()) if is_append else ()), path]
    return [path for active_dirs in dirs_by_date.values() for path in active_dirs]
