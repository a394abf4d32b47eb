"""Streaming daily statistics and crawl sessions per top-level category.

Both jobs require rows in ``loaded_at`` order and drop rows that exceed the allowed lateness.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    make_interval,
    timestamp_diff,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from shelftrail.functions.text import product_url, top_category
from shelftrail.functions.times import epoch_seconds, is_later_by
from shelftrail.plans.pricing.promotions import is_promoted
from shelftrail.session import checkpoint
from shelftrail.streaming.job import (
    ALLOWED_LATENESS,
    StreamJob,
    is_too_late,
    get_latest_load_time,
    with_event_time,
)
from shelftrail.streaming.tables import UpsertTable, ProvisionalAppendTable

SESSION_GAP = datetime.timedelta(minutes=30)

_DAILY_STATS_SCHEMA = """
    day date, top_category string, observations bigint, avg_price double, min_price int, max_price int,
    promoted bigint, price_sum bigint
"""
_SESSIONS_SCHEMA = "top_category string, started_at timestamp_ntz, ended_at timestamp_ntz, row_count bigint, unpriced bigint"


class DailyCategoryStats(StreamJob):
    """Maintain price and promotion statistics per day and top-level category in ``daily_figures``.

    An observation is a product's price at a point in time. It is deduplicated across loads and counts as
    ``promoted`` if any of its rows advertises a discount. Observations stay in the state store until
    the watermark rules out further duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.figures = UpsertTable(
            spark,
            f"{folder}/daily_figures",
            _DAILY_STATS_SCHEMA,
            ["day", "top_category"],
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        valid_df = with_event_time(
            stream_df.filter(isnotnull("item_url") & (col("price") > 0))
        ).withColumns(
            {
                "top_category": top_category("category"),
                "url": product_url("item_url"),
                "batch": current_timestamp(),
            }
        )
        # Unlike dropDuplicates, an aggregation deduplicates before the shuffle. The timestamp is constant
        # within a batch, so an observation is new if its earliest and latest batch timestamps match.
        current_batch_ts = F.max("batch")
        observations_df = valid_df.groupBy(
            "event_time", "created_at", "top_category", "url", "price"
        ).agg(
            (F.min("batch") == current_batch_ts).alias("is_new"),
            F.min(when(is_promoted(), col("batch")))
            .eqNullSafe(current_batch_ts)
            .alias("is_newly_promoted"),
        )
        updates_df = observations_df.select(
            "created_at", "top_category", "price", "is_new", "is_newly_promoted"
        )
        return updates_df.writeStream.outputMode("update").foreachBatch(
            self._add_to_figures
        )

    def result(self) -> DataFrame:
        return self.figures.read().drop("price_sum")

    def _add_to_figures(self, updates_df: DataFrame, batch_id: int) -> None:
        batch_stats_df = updates_df.groupBy(
            to_date("created_at").alias("day"), "top_category"
        ).agg(
            count_if("is_new").alias("observations"),
            F.sum(when(col("is_new"), col("price")).otherwise(0)).alias("price_sum"),
            count_if("is_newly_promoted").alias("promoted"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )

        def running_total(column: str) -> Column:
            return col(column) + coalesce(col("stored")[column], lit(0))

        merged_stats_df = self.figures.with_stored(
            batch_stats_df, batch_id
        ).withColumns(
            {
                "observations": running_total("observations"),
                "price_sum": running_total("price_sum"),
                "promoted": running_total("promoted"),
                "avg_price": running_total("price_sum") / running_total("observations"),
                "min_price": least("min_price", "stored.min_price"),
                "max_price": greatest("max_price", "stored.max_price"),
            }
        )
        self.figures.upsert(merged_stats_df, batch_id)


class CrawlSessions(StreamJob):
    """Maintain crawl sessions per top-level category in ``sessions``, splitting on inactivity longer than ``gap``.

    Rows in the same ``gap``-sized time bucket always share a session, so each batch is pre-aggregated
    into buckets, a few dozen per category and day. These are merged with the open sessions.
    A session is finalized once no row within the allowed lateness can extend it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: datetime.timedelta = SESSION_GAP
    ) -> None:
        super().__init__(spark, folder)
        self.gap = gap
        self.sessions = ProvisionalAppendTable(
            spark, f"{folder}/sessions", _SESSIONS_SCHEMA
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        on_time_df = stream_df.filter(~is_too_late()).select(
            top_category("category").alias("top_category"),
            "created_at",
            "loaded_at",
            "price",
        )
        return on_time_df.writeStream.foreachBatch(self._take_batch)

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        gap_seconds = int(self.gap.total_seconds())
        buckets_df = checkpoint(
            batch_df.groupBy(
                "top_category", floor(epoch_seconds("created_at") / gap_seconds)
            ).agg(
                F.min("created_at").alias("started_at"),
                F.max("created_at").alias("ended_at"),
                count("*").alias("row_count"),
                count_if(isnull("price")).alias("unpriced"),
                F.max("loaded_at").alias("loaded_at"),
            )
        )
        open_sessions_df = self.sessions.left_open(batch_id)
        intervals_df = open_sessions_df.unionByName(
            buckets_df.select(open_sessions_df.columns)
        )

        duration_seconds = (
            timestamp_diff("MICROSECOND", "started_at", "ended_at").cast("decimal(18)")
            / 1_000_000
        )
        session_window = F.session_window(
            "started_at", make_interval(secs=duration_seconds + gap_seconds)
        )
        sessions_df = intervals_df.groupBy("top_category", session_window).agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("row_count").alias("row_count"),
            F.sum("unpriced").alias("unpriced"),
        )
        is_final = is_later_by(
            get_latest_load_time(buckets_df),
            col("ended_at"),
            ALLOWED_LATENESS + self.gap,
        )
        self.sessions.append(sessions_df, is_final, batch_id)
