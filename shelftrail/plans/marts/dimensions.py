"""The brand, category, product and calendar dimensions."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    dayname,
    dayofmonth,
    dayofweek,
    format_string,
    md5,
    month,
    monthname,
    quarter,
    struct,
    upper,
    weekday,
    weekofyear,
    when,
    year,
)

from shelftrail.functions.text import category_level
from shelftrail.functions.times import midnight_seconds, timestamp_ntz_literal
from shelftrail.operators.days import date_spine
from shelftrail.plans.observations import HISTORY_START

# The inclusive calendar date range that existing dashboards depend on.
CALENDAR_START = datetime.date(2020, 1, 1)
CALENDAR_END = datetime.date(2024, 11, 30)

CATEGORY_LEVELS = 5


def brand_dimension(df: DataFrame) -> DataFrame:
    """Return the distinct brands with their hash keys."""
    return (
        df.select("brand").distinct().select(md5("brand").alias("brand_hash"), "brand")
    )


def category_dimension(df: DataFrame) -> DataFrame:
    """Return the distinct category paths with their hash keys and first five levels."""
    levels = [
        category_level("category", level).alias(f"category_{level}")
        for level in range(1, CATEGORY_LEVELS + 1)
    ]
    return (
        df.select("category")
        .distinct()
        .select(md5("category").alias("category_hash"), "category", *levels)
    )


def product_dimension(df: DataFrame) -> DataFrame:
    """Return product attributes, first and last seen times and observation count per ``source`` and ``url_hash``.

    Name, SKU, brand and category come from the latest observation, with ties broken by the greatest values.
    A product with no valid timestamp still gets a row, with null ``first_seen`` and ``last_seen``.
    """
    attributes = ["name", "sku", "brand", "category"]
    observed_at = when(
        col("created_at") >= timestamp_ntz_literal(HISTORY_START), col("created_at")
    )
    states = df.groupBy("url", "source", *attributes).agg(
        F.min(observed_at).alias("first_seen"),
        F.max(observed_at).alias("last_seen"),
        count("*").alias("rows"),
    )
    latest = F.max(struct("last_seen", *attributes))
    products = states.groupBy("source", "url").agg(
        latest["name"].alias("name"),
        latest["sku"].alias("sku"),
        md5(latest["brand"]).alias("brand_hash"),
        md5(latest["category"]).alias("category_hash"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("rows").alias("observations"),
    )
    return products.select(md5("url").alias("url_hash"), "*")


def calendar_dimension(
    spark: SparkSession,
    first: datetime.date = CALENDAR_START,
    last: datetime.date = CALENDAR_END,
) -> DataFrame:
    """Build the calendar dimension with one row per day. Weeks are ISO weeks and ``dow_no`` counts from Sunday.

    Despite its name, ``day_of_year`` is the day of the month, as existing dashboards expect.
    """
    day = col("day")
    return date_spine(spark, first, last).select(
        midnight_seconds(day).alias("date_id"),
        day.alias("date_value"),
        year(day).alias("year_no"),
        quarter(day).alias("qtr_no"),
        format_string("QTR%d", quarter(day)).alias("qtr_name"),
        month(day).alias("month_no"),
        monthname(day).alias("month_name"),
        concat_ws(" ", monthname(day), year(day)).alias("month_year"),
        weekofyear(day).alias("week_no"),
        dayofmonth(day).alias("day_of_year"),
        dayofweek(day).alias("dow_no"),
        upper(dayname(day)).alias("day_name"),
        (weekday(day) >= 5).cast("int").alias("is_weekend"),
    )
