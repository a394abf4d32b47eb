"""Append streaming observations to the price fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from shelftrail.functions.times import timestamp_ntz_literal
from shelftrail.operators.dedup import first_per_key
from shelftrail.plans.marts.facts import (
    FACT_KEY,
    TIE_BREAKERS,
    normalise_observations,
    with_keys,
    with_url_keys,
)
from shelftrail.plans.marts.store import FACT_COLUMNS, Mart
from shelftrail.session import run_concurrently
from shelftrail.shops import MARKET
from shelftrail.sources.insert_only import InsertOnlyTable
from shelftrail.streaming.job import OBSERVATION_SCHEMA, StreamJob, is_too_late
from shelftrail.streaming.tables import BatchTable

_FACT_SCHEMA = f"{FACT_COLUMNS}, loaded_at timestamp_ntz, day date"


class FactAppender(StreamJob):
    """Append the first loaded price per product and second to ``fact``, and keep its dimensions up to date.

    Rows must arrive in ``loaded_at`` order; those that exceed the allowed lateness go to ``too_late``.
    Each batch therefore only needs to check the last few daily partitions for duplicates.

    A batch may end partway through a load whose remaining rows could still win a tie-break. The latest
    load's facts are buffered in ``open_load`` and appended to ``fact`` once a later load begins.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.dimensions = Mart(spark, folder)
        self.fact = InsertOnlyTable(spark, f"{folder}/fact", _FACT_SCHEMA, FACT_KEY)
        self.open_load = BatchTable(
            spark, f"{folder}/open_load", f"{_FACT_SCHEMA}, url string"
        )
        self.too_late = BatchTable(spark, f"{folder}/too_late", OBSERVATION_SCHEMA)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        valid_df = stream_df.dropna(subset=["item_url", "price", "brand", "category"])
        return valid_df.writeStream.foreachBatch(self._take_batch)

    def result(self) -> DataFrame:
        # The pending load may contain keys already inserted by earlier loads.
        pending_df = self.open_load.batch(self.open_load.last_batch()).drop("url")
        date_range = pending_df.agg(F.min("day"), F.max("day")).first()
        new_facts_df = (
            self.fact.unseen(pending_df, tuple(date_range))
            if all(date_range)
            else pending_df
        )
        return self.fact.read().unionByName(new_facts_df).drop("day")

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        on_time_df = normalise_observations(batch_df.filter(~is_too_late()), MARKET)
        pending_df = self.open_load.batch(batch_id - 1)
        candidates_df = pending_df.unionByName(
            with_keys(on_time_df, "second").select(pending_df.columns)
        )
        (first_day, last_day, latest_load_time), *_ = run_concurrently(
            self.spark,
            candidates_df.agg(
                F.min("day"), F.max("day"), F.max("loaded_at").cast("string")
            ).first,
            lambda: self.dimensions.load_dimensions(on_time_df),
            lambda: self.too_late.write(batch_df.filter(is_too_late()), batch_id),
        )
        if latest_load_time is None:
            self.open_load.write(pending_df, batch_id)
            return

        is_open = col("loaded_at") == timestamp_ntz_literal(latest_load_time)
        run_concurrently(
            self.spark,
            lambda: self.fact.insert_unseen(
                _deduplicate_by_first_load(candidates_df.filter(~is_open)),
                (first_day, last_day),
            ),
            lambda: self.open_load.write(
                _deduplicate_by_first_load(candidates_df.filter(is_open)), batch_id
            ),
        )


def _deduplicate_by_first_load(candidates_df: DataFrame) -> DataFrame:
    return with_url_keys(
        first_per_key(candidates_df, ["date_id", "url"], ["loaded_at", *TIE_BREAKERS])
    )
