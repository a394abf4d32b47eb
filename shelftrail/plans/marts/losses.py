"""Audit the warehouse rows that daily incremental loads never write to the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from shelftrail.functions.text import product_url
from shelftrail.shops import WAREHOUSE_SHOPS, Shop
from shelftrail.sources.tables import read_prices, union_all

OUTCOMES = ("no_url", "no_price", "not_newest", "no_brand", "no_category", "eligible")


def mart_losses(observations: DataFrame, shop: Shop) -> DataFrame:
    """Count rows per day and ``outcome``, assuming the latest day was loaded after every ``loaded_at``.

    Each row gets the first matching entry in ``OUTCOMES``; 'not_newest' marks late-arriving rows, loaded
    with or after a later day's data. ``lost_urls`` counts the ``urls`` with no eligible row on that day.
    """
    rows = observations.withColumn("day", to_date("created_at"))
    later_days_window = Window.orderBy(desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row per day, so both the unpartitioned window and the broadcast stay small.
    daily_cutoffs = rows.groupBy("day").agg(
        F.min(F.min("loaded_at")).over(later_days_window).alias("overtaken_at")
    )
    outcome = (
        when(isnull("item_url"), "no_url")
        .when(isnull("price"), "no_price")
        .when(col("overtaken_at") <= col("loaded_at"), "not_newest")
        .when(isnull("brand"), "no_brand")
        .when(isnull(shop.category_path), "no_category")
        .otherwise("eligible")
    )
    classified = rows.join(broadcast(daily_cutoffs), "day").withColumn(
        "outcome", outcome
    )
    counts_per_url = classified.groupBy(
        "day", product_url("item_url").alias("url")
    ).agg(*(count_if(col("outcome") == name).alias(name) for name in OUTCOMES))
    return (
        counts_per_url.withColumn("is_lost", isnotnull("url") & (col("eligible") == 0))
        .unpivot(["day", "url", "is_lost"], list(OUTCOMES), "outcome", "rows")
        .filter("rows > 0")
        .groupBy("day", "outcome")
        .agg(
            F.sum("rows").alias("row_count"),
            count("url").alias("urls"),
            count_if("is_lost").alias("lost_urls"),
        )
    )


def mart_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows excluded from the daily mart load, by day and reason; see :func:`mart_losses`."""
    return union_all(
        mart_losses(read_prices(spark, data_dir, shop), shop).select(
            lit(shop.name).alias("source"), "*"
        )
        for shop in WAREHOUSE_SHOPS
    )
