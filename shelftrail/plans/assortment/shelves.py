"""Stockout periods and weekly assortment churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    max_by,
    trunc,
)

from shelftrail.operators.days import fill_gaps
from shelftrail.operators.dedup import latest_per_key
from shelftrail.plans.observations import daily_window, product_observations
from shelftrail.shops import GROCER
from shelftrail.sources.tables import read_all_prices, read_prices

OUT_OF_STOCK = "outOfStock"


def stockouts(observations: DataFrame) -> DataFrame:
    """Return each product's stockout periods, based on end-of-day status. Unobserved days do not end a period.

    ``back_on`` is the next day the product was seen in stock. It and ``days_out`` are null for ongoing stockouts.
    """
    stock_observations = product_observations(observations).filter(
        isnotnull("stock_status")
    )
    flagged = stock_observations.withColumn(
        "is_out", col("stock_status") == OUT_OF_STOCK
    )
    daily_status = latest_per_key(
        flagged, ["url", "day"], [desc("is_out")]
    ).withColumns(
        {
            "spell": count_if(~col("is_out")).over(daily_window()),
            "next_day": lead("day").over(daily_window()),
        }
    )
    stockout_periods = (
        daily_status.filter("is_out")
        .groupBy("url", "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("days_seen"),
            max_by("next_day", "day").alias("back_on"),
        )
    )
    return stockout_periods.withColumn(
        "days_out", datediff("back_on", "first_day")
    ).drop("spell")


def weekly_churn(observations: DataFrame) -> DataFrame:
    """Count active products and week-over-week churn per ``source`` and week (starting Monday).

    ``new_urls`` counts products seen for the first time, ``returned`` those seen again after a gap, and
    ``dropped`` those seen the previous week but not this one. Weeks with no observations are included.
    """
    product_weeks = (
        product_observations(observations)
        .select("source", "url", trunc("day", "week").alias("week"))
        .distinct()
    )
    gap_days = datediff(
        "week", lag("week").over(Window.partitionBy("source", "url").orderBy("week"))
    )
    weekly_counts = (
        product_weeks.withColumn("days_away", gap_days)
        .groupBy("source", "week")
        .agg(
            count("*").alias("active"),
            count_if(isnull("days_away")).alias("new_urls"),
            count_if(col("days_away") > 7).alias("returned"),
        )
    )
    retained = col("active") - col("new_urls") - col("returned")
    previous_active = lag("active", default=0).over(
        Window.partitionBy("source").orderBy("week")
    )
    return fill_gaps(weekly_counts, ["source"], "week", step=7).withColumn(
        "dropped", previous_active - retained
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stockout periods and restock dates for the grocer's products; see :func:`stockouts`."""
    return stockouts(read_prices(spark, data_dir, GROCER))


def assortment_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning and dropped products per shop and week; see :func:`weekly_churn`."""
    return weekly_churn(read_all_prices(spark, data_dir))
