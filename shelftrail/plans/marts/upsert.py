"""Upsert observations into a daily price table, keeping the latest record per key."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from shelftrail.functions.times import midnight_seconds
from shelftrail.operators.dedup import latest_per_key
from shelftrail.plans.feed_typing import readable_prices
from shelftrail.plans.marts.facts import normalise_observations
from shelftrail.session import resolve_output_dir
from shelftrail.shops import MARKET
from shelftrail.sources.commits import PartitionOverwriteTable
from shelftrail.sources.tables import read_prices, read_table

_SCHEMA = "date_id bigint, url string, price int, created_at timestamp_ntz, action string, merge_id string"
_KEY = ["date_id", "url"]


class DailyPriceTable:
    """A table with one price per day and product. A merge overwrites only the affected partitions, in one commit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = PartitionOverwriteTable(spark, path, _SCHEMA, partition="date_id")

    def merge(self, observations: DataFrame, merge_id: str) -> None:
        """Upsert ``url, created_at, price`` rows, updating existing keys only if the timestamp is strictly later.

        The merge is idempotent and atomic, so readers never see a partial result.
        """
        incoming = observations.withColumn("date_id", midnight_seconds("created_at"))
        updates = latest_per_key(incoming, _KEY, ["price"]).select(
            *_KEY, struct("price", "created_at").alias("new")
        )
        existing = self.table.read_touched(incoming).select(
            *_KEY, struct("price", "created_at", "action", "merge_id").alias("old")
        )

        is_newer = col("new.created_at") > col("old.created_at")
        action = when(isnull("old"), "inserted").when(is_newer, "updated")
        new_row = struct(
            "new.price",
            "new.created_at",
            action.alias("action"),
            lit(merge_id).alias("merge_id"),
        )
        merged_row = when(action.isNotNull(), new_row).otherwise(col("old"))
        merged = (
            existing.join(updates, _KEY, "full")
            .withColumn("row", merged_row)
            .select(*_KEY, "row.*")
        )
        self.table.commit(merged, merge_id)

    def read(self, merge_id: str) -> DataFrame:
        """Return all rows with the ``action`` taken by the given merge: 'inserted', 'updated' or 'kept'."""
        action = when(col("merge_id") == merge_id, col("action")).otherwise("kept")
        return self.table.read().withColumn("action", action).drop("merge_id")


def fact_prices_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the marketplace feed into the daily price table, so that corrected prices replace old ones.

    The first run backfills the table from the warehouse. Returns the full merged table.
    """
    prices = DailyPriceTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/daily_prices"
    )
    prices.merge(
        normalise_observations(read_prices(spark, data_dir), MARKET).filter(
            isnotnull("price")
        ),
        "warehouse",
    )
    merge_id = f"feed-{uuid.uuid4().hex}"
    prices.merge(
        readable_prices(read_table(spark, data_dir, MARKET.feed_table)), merge_id
    )
    return prices.read(merge_id)
