"""Track which feed files have been ingested into a warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelftrail.plans.staging.stage import StagingArea
from shelftrail.shops import Shop
from shelftrail.sources import files
from shelftrail.sources.parquet import create_empty_df, overwrite_and_read
from shelftrail.sources.warehouse import Warehouse

# Load IDs have the form <file date>.<random suffix>. Loads not limited to one date use this prefix instead.
ANY_DATE = "any"

_ENTRY_SCHEMA = (
    "file_path string, file_date string, run_no int, late boolean, bad boolean"
)


class FileLedger:
    """An ingestion log in the staging area, with one file manifest per append.

    A manifest is written before its load starts and takes effect once the warehouse has committed the load ID.
    Files and rows therefore become visible atomically, even if a run is interrupted.
    """

    def __init__(self, staging: StagingArea, warehouse: Warehouse, shop: Shop) -> None:
        self.spark = staging.spark
        self.folder = f"{staging.folder}/_appends/{shop.name}"
        self.warehouse = warehouse
        self.table = shop.prices_table

    def taken(self, file_date: str | None = None) -> DataFrame:
        """Return the files of all committed loads, or only of the loads that could include ``file_date``."""
        committed_ids = self.warehouse.load_ids(self.table)
        load_ids = {
            load_id
            for load_id in committed_ids
            if not file_date or load_id.partition(".")[0] in (file_date, ANY_DATE)
        }
        manifests = [
            path
            for path in files.find(self.spark, self.folder, "*")
            if path.rpartition("/")[2] in load_ids
        ]
        return (
            self.spark.read.schema(_ENTRY_SCHEMA).parquet(*manifests)
            if manifests
            else create_empty_df(self.spark, _ENTRY_SCHEMA)
        )

    def note(self, feed_files: DataFrame, load_id: str) -> DataFrame:
        """Write the manifest of files that a load is about to ingest, and read it back."""
        return overwrite_and_read(feed_files, f"{self.folder}/{load_id}")
