"""Find warehouse rows that fail data quality checks and the loads that introduced them."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    to_date,
    trim,
    when,
)

from shelftrail.functions.text import product_url
from shelftrail.operators.data_tests import null_counts, find_orphans
from shelftrail.operators.medians import histogram, histogram_median
from shelftrail.operators.skew import join_lookup
from shelftrail.plans.marts.dimensions import CALENDAR_END, calendar_dimension
from shelftrail.plans.observations import priced_observations
from shelftrail.sources.tables import read_prices, read_table, union_all

PRICE_TABLES = ("market_prices", "grocer_prices")
REQUIRED_COLUMNS = ("created_at", "item_url", "price", "brand", "category")


def nulls_per_load(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count, null count and null rate per ``table_name``, column and load date."""
    counts = null_counts(
        df.withColumn("load_day", to_date("loaded_at")),
        columns,
        ["table_name", "load_day"],
    )
    failure_share = (col("failures") / col("row_count")).alias("failure_share")
    return counts.select(
        "table_name", "column_name", "load_day", "row_count", "failures", failure_share
    )


def find_duplicate_keys(df: DataFrame) -> DataFrame:
    """Return the duplicate (``created_at``, ``url``) keys per ``table_name``.

    ``prices`` is the distinct price count: one indicates a simple duplicate, and more indicate a conflict.
    """
    rows_with_url = df.filter(isnotnull("item_url"))
    key_stats = rows_with_url.groupBy(
        "table_name", "created_at", product_url("item_url").alias("url")
    ).agg(
        count("*").alias("row_count"),
        count_distinct("price").alias("prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return key_stats.filter("row_count > 1")


def find_orphan_values(
    prices: DataFrame, feed: DataFrame, brands: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Run three referential integrity tests and return each ``orphan`` value with its ``row_count``.

    'brand' finds brands missing from the brand list, 'date' finds observations outside the calendar, and
    'url' finds feed products missing from the warehouse.
    """
    relationships = {
        "brand": (prices.select(trim("brand")), brands.select(trim("brand"))),
        "date": (prices.select(to_date("created_at")), calendar.select("date_value")),
        "url": (
            feed.select(product_url("item_url")),
            prices.select(product_url("item_url")),
        ),
    }
    return union_all(
        find_orphans(*child_and_parent).select(
            lit(test).alias("test"), col("orphan").cast("string"), "row_count"
        )
        for test, child_and_parent in relationships.items()
    )


def find_price_outliers(
    observations: DataFrame, factor: int = 5, min_observations: int = 5
) -> DataFrame:
    """Return prices more than ``factor`` times above ('high') or below ('low') their product's median.

    These are most likely parsing errors. Duplicate rows count once, and products with fewer than
    ``min_observations`` observations are skipped.
    """
    observed_prices = priced_observations(observations).select(
        "url", "created_at", "price"
    )
    price_histogram = histogram(observed_prices.distinct(), ["url"], "price")
    medians = histogram_median(price_histogram, ["url"], "price").filter(
        col("count") >= min_observations
    )

    price = col("price").cast("bigint")
    median = col("median").cast("bigint")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    classified_prices = price_histogram.join(medians, "url").select(
        "url",
        "price",
        col("median").alias("median_price"),
        col("count").alias("observations"),
        direction.alias("direction"),
    )
    outliers = join_lookup(
        observed_prices, classified_prices.dropna(subset="direction"), ["url", "price"]
    )
    return outliers.select(
        *observed_prices.columns, "median_price", "observations", "direction"
    ).distinct()


def _read_with_table_name(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> DataFrame:
    return union_all(
        read_table(spark, data_dir, table).withColumn("table_name", lit(table))
        for table in tables
    )


def dq_not_null(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = PRICE_TABLES,
    columns: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Report which loads introduced nulls into required warehouse columns; see :func:`nulls_per_load`."""
    return nulls_per_load(_read_with_table_name(spark, data_dir, tables), columns)


def dq_unique(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = PRICE_TABLES
) -> DataFrame:
    """List duplicate observations, with or without conflicting prices; see :func:`find_duplicate_keys`."""
    return find_duplicate_keys(_read_with_table_name(spark, data_dir, tables))


def dq_relationships(
    spark: SparkSession, data_dir: str, calendar_end: datetime.date = CALENDAR_END
) -> DataFrame:
    """Check the referential integrity of marketplace brands, dates and products; see :func:`find_orphan_values`."""
    return find_orphan_values(
        prices=read_prices(spark, data_dir),
        feed=read_table(spark, data_dir, "market_feed"),
        brands=read_table(spark, data_dir, "brand_list"),
        calendar=calendar_dimension(spark, last=calendar_end),
    )


def price_outliers(
    spark: SparkSession, data_dir: str, factor: int = 5, min_observations: int = 5
) -> DataFrame:
    """Find marketplace prices that are far from their product's median price; see :func:`find_price_outliers`."""
    return find_price_outliers(read_prices(spark, data_dir), factor, min_observations)
