"""Streaming jobs for current product prices and price drop alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from shelftrail.operators.dedup import first_per_key
from shelftrail.plans.observations import priced_observations
from shelftrail.session import checkpoint, run_concurrently
from shelftrail.streaming.job import StreamJob, get_latest_load_time
from shelftrail.streaming.tables import UpsertTable, ProvisionalAppendTable

ALERT_DROP_PERCENT = 10

_CURRENT_PRICES_SCHEMA = """
    url string, price int, last_seen timestamp_ntz, first_seen timestamp_ntz,
    min_price int, max_price int, row_count bigint
"""
_NEW_LOW_SCHEMA = "url string, loaded_at timestamp_ntz, price int, previous_low int"


class LatestPrices(StreamJob):
    """Maintain each product's latest, minimum and maximum price and its row count in ``current_prices``.

    Rows may arrive in any order: a late row is counted but never overwrites a newer price. The state store
    holds one small row per product, and each batch writes only the products it changed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.current = UpsertTable(
            spark, f"{folder}/current_prices", _CURRENT_PRICES_SCHEMA, ["url"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        latest_then_lowest = F.max(
            struct("created_at", (-col("price")).alias("minus_price"))
        )
        products_df = (
            priced_observations(stream_df)
            .groupBy("url")
            .agg(
                (-latest_then_lowest["minus_price"]).alias("price"),
                F.max("created_at").alias("last_seen"),
                F.min("created_at").alias("first_seen"),
                F.min("price").alias("min_price"),
                F.max("price").alias("max_price"),
                count("*").alias("row_count"),
            )
        )
        return products_df.writeStream.outputMode("update").foreachBatch(
            self.current.upsert
        )

    def result(self) -> DataFrame:
        return self.current.read()


class PriceAlerts(StreamJob):
    """Alert when a product's lowest price in a load is at least ``drop_percent`` below its low from earlier loads.

    Rows must arrive in ``loaded_at`` order. ``lows`` tracks which load set each product's lowest price. A
    batch may end partway through a load, so that load's alerts stay provisional until a later load begins.
    Lows are stored in a table because a stateful function would send all rows for a hot key to one task.
    """

    def __init__(
        self, spark: SparkSession, folder: str, drop_percent: int = ALERT_DROP_PERCENT
    ) -> None:
        super().__init__(spark, folder)
        self.drop_percent = drop_percent
        self.lows = UpsertTable(spark, f"{folder}/lows", _NEW_LOW_SCHEMA, ["url"])
        self.alerts = ProvisionalAppendTable(
            spark, f"{folder}/alerts", f"{_NEW_LOW_SCHEMA}, drop_pct double"
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            priced_observations(stream_df)
            .select("url", "loaded_at", "price")
            .writeStream.foreachBatch(self._take_batch)
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_lows_df, latest_load_time = run_concurrently(
            self.spark,
            lambda: checkpoint(self._new_lows(batch_df, batch_id)),
            lambda: get_latest_load_time(batch_df),
        )
        prev_low = col("previous_low").cast("bigint")
        scaled_drop = 100 * (prev_low - col("price"))
        new_alerts_df = new_lows_df.filter(
            scaled_drop >= self.drop_percent * prev_low
        ).withColumn("drop_pct", scaled_drop / prev_low)
        alerts_df = first_per_key(
            new_alerts_df.unionByName(self.alerts.left_open(batch_id)),
            ["url", "loaded_at"],
            ["price"],
        )
        run_concurrently(
            self.spark,
            lambda: self.alerts.append(
                alerts_df, col("loaded_at") < latest_load_time, batch_id
            ),
            lambda: self.lows.upsert(
                first_per_key(new_lows_df, ["url"], ["price"]), batch_id
            ),
        )

    def _new_lows(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the loads that set a new lowest price for a product, along with its low from earlier loads."""
        load_lows_df = batch_df.groupBy("url", "loaded_at").agg(
            F.min("price").alias("price")
        )
        prior_window = (
            Window.partitionBy("url")
            .orderBy("loaded_at")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        loads_df = self.lows.with_stored(load_lows_df, batch_id).withColumn(
            "batch_low", F.min("price").over(prior_window)
        )

        is_same_load = col("stored.loaded_at") == col("loaded_at")
        stored_low = when(is_same_load, col("stored.previous_low")).otherwise(
            col("stored.price")
        )
        is_new_low = coalesce(
            col("price") < least("stored.price", "batch_low"), lit(True)
        )
        return loads_df.filter(is_new_low).select(
            *load_lows_df.columns, least(stored_low, "batch_low").alias("previous_low")
        )
