"""Shared input source, late-data handling and base class for streaming jobs."""

from __future__ import annotations

import datetime
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, timestamp_seconds
from pyspark.sql.streaming import DataStreamWriter

from shelftrail.functions.times import as_instant, is_later_by, timestamp_ntz_literal
from shelftrail.session import set_default_configs

ALLOWED_LATENESS = datetime.timedelta(hours=72)

_MAINTENANCE_INTERVAL_SECONDS = 300

OBSERVATION_SCHEMA = """
    created_at timestamp_ntz, loaded_at timestamp_ntz, item_url string, brand string, category string,
    price int, prev_price int
"""


def stream_observations(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream warehouse observations from Parquet files as they are added to a directory."""
    reader = spark.readStream.schema(OBSERVATION_SCHEMA).option(
        "recursiveFileLookup", "true"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(source_dir)


def is_too_late() -> Column:
    """Return whether a row was loaded more than ``ALLOWED_LATENESS`` after it was observed.

    Lateness is a property of the row itself, so results don't depend on batch boundaries.
    """
    return is_later_by(col("loaded_at"), col("created_at"), ALLOWED_LATENESS)


def with_event_time(observations_df: DataFrame) -> DataFrame:
    """Drop rows that exceed the allowed lateness and derive a watermarked ``event_time`` from ``created_at``.

    Given rows in ``loaded_at`` order, the watermark only evicts state and never drops a row. Rows dated after
    their load time are kept but don't advance the watermark, so clock skew cannot make valid rows late.
    """
    # The initial watermark is the epoch, so timestamps at or before it would immediately count as late.
    event_time = greatest(as_instant("created_at"), timestamp_seconds(lit(1)))
    on_time_df = observations_df.filter(~is_too_late()).withColumn(
        "event_time", event_time
    )
    is_future = col("created_at") > col("loaded_at")
    delay = f"{ALLOWED_LATENESS.total_seconds() + 1:.0f} seconds"
    return (
        on_time_df.filter(~is_future)
        .withWatermark("event_time", delay)
        .unionByName(on_time_df.filter(is_future))
    )


def get_latest_load_time(df: DataFrame) -> Column:
    """Return the latest ``loaded_at`` as a literal, or null if ``df`` is empty. Only that load can be incomplete."""
    latest_load_time = df.agg(F.max("loaded_at").cast("string")).first()[0]
    return (
        timestamp_ntz_literal(latest_load_time)
        if latest_load_time
        else lit(None).cast("timestamp_ntz")
    )


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one directory and resumes from it on restart."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's streaming query without starting it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of its last completed batch."""

    def run(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        chore: Callable[[], None] = lambda: None,
    ) -> None:
        """Process new data since the last run, or keep running if given a trigger ``interval`` such as '5 minutes'.

        ``chore`` is a maintenance callback, invoked every five minutes while the query runs and once it finishes.
        """
        spark_configs = {
            # None of the jobs emit output without new input rows.
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
            # By default Spark starts one listing task per file in a batch.
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                self.spark.sparkContext.defaultParallelism
            ),
        }
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/position"
        )
        configured_writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        applied_config_keys = set_default_configs(self.spark, spark_configs)
        try:
            query = configured_writer.start()
            while not query.awaitTermination(_MAINTENANCE_INTERVAL_SECONDS):
                chore()
            chore()
        finally:
            for key in applied_config_keys:
                self.spark.conf.unset(key)
