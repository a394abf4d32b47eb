"""Filter, chunk and deduplicate rows."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, to_date, trim

from shelftrail.functions.times import parse_timestamp
from shelftrail.operators.chunks import ROW_POSITION_COLUMNS, assign_chunks
from shelftrail.operators.days import date_spine, resolve_relative_date, within_days
from shelftrail.operators.dedup import deduplicate_reloads, latest_records
from shelftrail.operators.incremental import filter_new_rows_by_null_rule
from shelftrail.sources.tables import read_prices, read_table, union_all

REPORT_DAY = datetime.date(2024, 10, 31)
REPORT_RANGES = (
    ("today", "today"),
    ("7_days_ago", "yesterday"),
    ("2_weeks_ago", "1_week_ago"),
    ("1_month_ago", "today"),
    ("1_year_ago", "2_months_ago"),
    ("today", "3_days_ago"),
)


def daily_totals(
    observations: DataFrame,
    ranges: Sequence[tuple[str, str]],
    anchor: datetime.date | None = None,
) -> DataFrame:
    """Return the daily row count and price sum for each relative ``(start, end)`` date range.

    Dates are resolved against ``anchor``, which defaults to today. Both bounds are inclusive, and days
    without data are included.
    """
    bounds = {
        date_range: [resolve_relative_date(phrase, anchor) for phrase in date_range]
        for date_range in ranges
    }
    spine = union_all(
        date_spine(observations.sparkSession, start_date, end_date).select(
            lit(start_phrase).alias("start_phrase"),
            lit(end_phrase).alias("end_phrase"),
            "day",
        )
        for (start_phrase, end_phrase), (start_date, end_date) in bounds.items()
    )
    start_dates, end_dates = zip(*bounds.values())
    totals = (
        observations.filter(within_days("created_at", min(start_dates), max(end_dates)))
        .groupBy(to_date("created_at").alias("day"))
        .agg(count("*").alias("row_count"), F.sum("price").alias("price_sum"))
    )
    return (
        spine.join(totals, "day", "left")
        .fillna({"row_count": 0})
        .select(*spine.columns, "row_count", "price_sum")
    )


def relative_date_range(
    spark: SparkSession, data_dir: str, anchor: datetime.date = REPORT_DAY
) -> DataFrame:
    """Aggregate marketplace observations by day over relative date ranges; see :func:`daily_totals`."""
    return daily_totals(read_prices(spark, data_dir), REPORT_RANGES, anchor)


def chunk_assign(
    spark: SparkSession, data_dir: str, chunk_size: int = 1000
) -> DataFrame:
    """Assign marketplace prices to deterministic pseudorandom chunks for batch processing."""
    prices = read_prices(spark, data_dir).select(
        "created_at", "item_url", "price", "loaded_at"
    )
    return assign_chunks(prices, chunk_size, identity=ROW_POSITION_COLUMNS)


def dedup_max_date(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("sku", "item_url"),
    date_column: str = "created_at",
) -> DataFrame:
    """Return the latest marketplace feed records per key, dropping those without a parseable timestamp."""
    feed = read_table(spark, data_dir, "market_feed").drop("file_name")
    return latest_records(
        feed.withColumn(date_column, parse_timestamp(date_column)), keys, date_column
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate marketplace observations, adding the load count and first load time of each."""
    return deduplicate_reloads(read_prices(spark, data_dir), "loaded_at")


def unseen_keys_null_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed SKUs that are missing from the warehouse under each null-handling rule."""
    sku = trim("sku").alias("sku")
    candidates = (
        read_table(spark, data_dir, "market_feed")
        .groupBy(sku)
        .agg(count("*").alias("feed_rows"))
    )
    return filter_new_rows_by_null_rule(
        candidates, read_prices(spark, data_dir).select(sku), "sku"
    )
