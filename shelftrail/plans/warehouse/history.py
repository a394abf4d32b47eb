"""Price history partitioned by date, so that readers can prune the partitions they do not need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, to_date
from pyspark.sql.types import StructType

from shelftrail.session import checkpoint, resolve_output_dir
from shelftrail.sources.commits import PartitionOverwriteTable
from shelftrail.sources.parquet import DATE_PARTITION_COLUMNS, write_by_date
from shelftrail.sources.tables import read_prices, union_all


def folder_totals(history: DataFrame) -> DataFrame:
    """Return the row count, price sum, file count and maximum rows per file for each stored date partition."""
    per_file = history.groupBy(*DATE_PARTITION_COLUMNS, "_metadata.file_name").agg(
        count("*").alias("rows"), F.sum("price").alias("price_sum")
    )
    return per_file.groupBy(*DATE_PARTITION_COLUMNS).agg(
        F.sum("rows").alias("row_count"),
        F.sum("price_sum").alias("price_sum"),
        count("*").alias("files"),
        F.max("rows").alias("largest_file"),
    )


def partitioned_history_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full marketplace history partitioned by year, month and day, and read back per-partition totals."""
    path = f"{resolve_output_dir(spark, output_dir)}/price_history"
    return folder_totals(
        write_by_date(read_prices(spark, data_dir), path, "created_at")
    )


class DailyHistory:
    """Observations partitioned by day, with support for late-arriving data."""

    def __init__(
        self, spark: SparkSession, path: str, observations: StructType
    ) -> None:
        self.table = PartitionOverwriteTable(
            spark,
            path,
            StructType(list(observations)).add("day", "date"),
            partition="day",
        )

    def take_in(self, incoming: DataFrame, load_id: str) -> None:
        """Rewrite only the partitions affected by ``incoming``, combining their existing and new rows.

        The old partitions stay valid until all new ones are complete. Idempotent for a given ``load_id``.
        """
        with_day = incoming.withColumn("day", to_date("created_at"))
        if load_id not in self.table.labels():
            self.table.commit(
                self.table.read_touched(with_day).unionByName(with_day), load_id
            )

    def append(self, incoming: DataFrame, load_id: str) -> None:
        """Append ``incoming`` to its day partitions as new files, for :meth:`compact` to merge later."""
        self.table.append(incoming.withColumn("day", to_date("created_at")), load_id)

    def compact(self) -> DataFrame:
        """Compact partitions with many small files, and read back file counts and totals for every day.

        Row contents and other partitions are unchanged. An interrupted run leaves the history intact.
        """
        counts_before = checkpoint(
            self.table.file_counts().select("day", col("files").alias("files_before"))
        )
        self.table.compact()
        per_load = (
            self.table.read()
            .groupBy("day", "loaded_at")
            .agg(F.sum("price").alias("price_sum"))
        )
        totals = per_load.groupBy("day").agg(
            count("loaded_at").alias("loads"), F.sum("price_sum").alias("price_sum")
        )
        return (
            counts_before.join(self.table.file_counts(), "day")
            .join(totals, "day")
            .withColumnsRenamed({"files": "files_after", "rows": "row_count"})
            .withColumn("rewritten", col("files_after") < col("files_before"))
            .select(
                "day",
                "files_before",
                "files_after",
                "rewritten",
                "row_count",
                "loads",
                "price_sum",
            )
        )

    def report(self, load_id: str) -> DataFrame:
        """Return each day's row count before the given load, its current totals, and whether the load rewrote it."""
        snapshots = union_all(
            [
                self.table.read(before=load_id).select(
                    "day", lit("before").alias("reading")
                ),
                self.table.read_commits([load_id]).select(
                    "day", lit("written").alias("reading")
                ),
                self.table.read().select("day", lit("now").alias("reading"), "price"),
            ]
        )
        return snapshots.groupBy("day").agg(
            count_if(col("reading") == "before").alias("rows_before"),
            count_if(col("reading") == "now").alias("row_count"),
            F.sum("price").alias("price_sum"),
            bool_or(col("reading") == "written").alias("rewritten"),
        )
