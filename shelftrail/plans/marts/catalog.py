"""Register the star schemas in the catalog, so dashboards can query by table name instead of by path."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelftrail.plans.marts.dimensions import CALENDAR_END, calendar_dimension
from shelftrail.plans.marts.facts import (
    latest_prices,
    select_mart_rows,
    filter_with_dimension_keys,
)
from shelftrail.plans.marts.store import Mart
from shelftrail.session import map_concurrently, resolve_output_dir, run_concurrently
from shelftrail.shops import WAREHOUSE_SHOPS, Shop
from shelftrail.sources.parquet import register_table, overwrite_and_read
from shelftrail.sources.tables import read_prices, union_all

_MONTHLY_CATEGORIES = """
    SELECT coalesce(month_year, 'none') AS month_year, category_1, count(*) AS facts,
        count(DISTINCT url_hash) AS urls, count(DISTINCT brand) AS brands, sum(price) AS price_sum
    FROM IDENTIFIER(:mart || '_fact')
    JOIN IDENTIFIER(:mart || '_dim_brands') USING (brand_hash)
    JOIN IDENTIFIER(:mart || '_dim_categories') USING (category_hash)
    LEFT JOIN IDENTIFIER(:calendar) ON day = date_value
    GROUP BY ALL
"""


def publish_calendar(
    spark: SparkSession,
    base_dir: str,
    last: datetime.date = CALENDAR_END,
    prefix: str = "",
) -> None:
    """Write the calendar dimension shared by all shops and register it as ``dim_dates``."""
    path = f"{base_dir}/dim_dates"
    register_table(
        spark,
        f"{prefix}dim_dates",
        path,
        overwrite_and_read(calendar_dimension(spark, last=last), path).schema,
    )


def publish_mart(
    observations: DataFrame, shop: Shop, base_dir: str, prefix: str = ""
) -> None:
    """Insert new facts for all dates into ``<base_dir>/<shop>`` and register its tables under the shop's name.

    Publishing is idempotent. ``prefix`` may name a database, as in 'prices.'.
    """
    mart = Mart(observations.sparkSession, f"{base_dir}/{shop.name}")
    rows = select_mart_rows(observations, shop).dropna(subset="price")
    mart.load_dimensions(rows)
    mart.load_facts(
        filter_with_dimension_keys(latest_prices(rows, "second")),
        datetime.date.min,
        datetime.date.max,
    )
    mart.register(prefix + shop.name)


def monthly_categories(spark: SparkSession, shop: Shop, prefix: str = "") -> DataFrame:
    """Query the catalog tables for fact, product and brand counts and price sum by month and top-level category."""
    metrics = spark.sql(
        _MONTHLY_CATEGORIES,
        {"mart": prefix + shop.name, "calendar": f"{prefix}dim_dates"},
    )
    return metrics.select(lit(shop.name).alias("source"), "*")


def mart_catalog_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, prefix: str = ""
) -> DataFrame:
    """Publish both shops' star schemas as catalog tables and return monthly category metrics from them."""
    base_dir = resolve_output_dir(spark, output_dir)

    def publish_shop(shop: Shop) -> None:
        publish_mart(read_prices(spark, data_dir, shop), shop, base_dir, prefix)

    run_concurrently(
        spark,
        lambda: map_concurrently(spark, publish_shop, WAREHOUSE_SHOPS),
        lambda: publish_calendar(spark, base_dir, prefix=prefix),
    )
    return union_all(
        monthly_categories(spark, shop, prefix) for shop in WAREHOUSE_SHOPS
    )
