"""Stage feed files as they land."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import DataStreamWriter

from shelftrail.plans.staging.stage import stage_records, staged_schema
from shelftrail.session import checkpoint
from shelftrail.shops import MARKET, Shop
from shelftrail.sources.commits import commit, list_commits
from shelftrail.sources.landing import (
    FeedFolder,
    parse_feed_files,
    records_or_placeholders,
)
from shelftrail.sources.parquet import MAX_ROWS_PER_FILE, read_partitions, read_parquet
from shelftrail.streaming.job import StreamJob


class FileStager(StreamJob):
    """Append each valid file's records to ``records/status=staged``, partitioned by file date.

    A malformed file doesn't fail the job; it produces one row with its path in ``records/status=broken``.
    Spark's file sink guarantees exactly-once output, even across restarts. Empty and hidden files,
    which Spark's file source skips, are staged the same way but stored in ``overlooked``.
    """

    def __init__(self, spark: SparkSession, folder: str, shop: Shop = MARKET) -> None:
        super().__init__(spark, folder)
        self.shop = shop
        self.path = f"{folder}/records"
        self.schema = staged_schema(spark, shop).add("status", "string")

    def follow(
        self,
        landing: FeedFolder,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> None:
        """Stage all unprocessed files in the landing directory; see :meth:`run`."""
        self.run(
            landing.stream(files_per_batch),
            interval,
            chore=lambda: self._take_overlooked(landing),
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        partition_columns = ["status", "file_date"]
        staged_df = (
            self._staged(stream_df)
            .filter("status != 'empty'")
            .hint("rebalance", *partition_columns)
        )
        writer = staged_df.writeStream.format("parquet").partitionBy(*partition_columns)
        return writer.options(path=self.path, maxRecordsPerFile=MAX_ROWS_PER_FILE)

    def result(self) -> DataFrame:
        return self._stored("staged").drop("file_path")

    def broken_files(self) -> DataFrame:
        """Return the files that were rejected because they are not a single JSON array of objects."""
        return self._stored("broken").select("file_path", "file_date")

    def _staged(self, files_df: DataFrame) -> DataFrame:
        """Return the staged records plus a placeholder row per 'broken' or 'empty' file, labeled by ``status``."""
        fields = self.shop.feed_fields
        parsed_df = parse_feed_files(files_df, fields, keep_undeclared=True).withColumn(
            "is_broken", isnull("records")
        )
        records_df = records_or_placeholders(
            parsed_df, fields, "is_broken", "file_path", "file_date"
        )
        status = (
            when(col("is_record"), "staged")
            .when(col("is_broken"), "broken")
            .otherwise("empty")
        )
        return stage_records(
            records_df.withColumn("status", status).drop("is_record", "is_broken"),
            self.shop,
        )

    def _take_overlooked(self, landing: FeedFolder) -> None:
        skipped_files_df = landing.listing().filter("is_hidden or bytes = 0")
        new_files_df = checkpoint(
            skipped_files_df.join(self._overlooked(), "file_path", "anti")
        )
        if not new_files_df.isEmpty():
            commit(
                self._staged(landing.open(new_files_df)),
                f"{self.folder}/overlooked",
                uuid.uuid4().hex,
            )

    def _overlooked(self) -> DataFrame:
        path = f"{self.folder}/overlooked"
        return read_partitions(
            self.spark, path, list(list_commits(self.spark, path).values()), self.schema
        )

    def _stored(self, status: str) -> DataFrame:
        stored_df = read_parquet(self.spark, self.path, self.schema).union(
            self._overlooked()
        )
        return (
            stored_df.filter(col("status") == status)
            .drop("status", "staging_run")
            .fillna({"file_date": ""})
        )
