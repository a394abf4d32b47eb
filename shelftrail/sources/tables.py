"""Schemas and readers for the jobs' input tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelftrail.operators.skew import repartition_small_scan
from shelftrail.shops import MARKET, WAREHOUSE_SHOPS, Shop
from shelftrail.sources.warehouse import ParquetWarehouse

SCHEMAS = {
    # Fetched pages and API responses.
    "market_pages": "page_id bigint, crawl_id bigint, url string, fetched_at timestamp_ntz, html string",
    "grocer_responses": "response_id bigint, crawl_id bigint, url string, fetched_at timestamp_ntz, body string",
    "babyshop_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    "pharmacy_responses": "response_id bigint, url string, fetched_at timestamp_ntz, body string",
    # Feed file contents and their raw records.
    "feed_files": "file_path string, modified_at timestamp_ntz, content string",
    "market_feed": """
        file_name string, created_at string, sku string, brand string, category string, name string,
        price string, rating string, voters string, prev_price string, discount string, item_url string
    """,
    "grocer_feed": """
        file_name string, created_at string, source_id string, sku string, category string, name string,
        brand string, item_size string, price string, item_type string, stock_status string,
        no_of_stock string, category_hierarchy string, item_url string, origin string, supplier string,
        type string, availability_status boolean, availability_max bigint
    """,
    # Warehouse tables: one row per product observation.
    "market_prices": """
        created_at timestamp_ntz, sku string, brand string, category string, name string, price int,
        rating double, voters int, prev_price int, discount double, item_url string, loaded_at timestamp_ntz
    """,
    "grocer_prices": """
        created_at timestamp_ntz, source_id string, sku string, category string, name string, brand string,
        item_size string, price int, item_type string, stock_status string, no_of_stock int,
        category_hierarchy string, item_url string, origin string, supplier string, type string,
        availability_status string, availability_max string, loaded_at timestamp_ntz
    """,
    # Product data and manually maintained reference lists.
    "grocer_catalog": """
        source_id string, name string, fetched_at timestamp_ntz, offer_ends string,
        category array<struct<level: int, name: string>>,
        badges array<string>,
        brand struct<name: string>,
        price struct<formatted_value: string, offer: double, regular: double>,
        stock struct<stock_level_status: string, value: bigint>,
        links struct<product_url: struct<href: string, rel: string>, image: struct<href: string, rel: string>>
    """,
    "match_labels": "pair_id bigint, market_name string, grocer_name string, is_match boolean",
    "brand_list": "brand_id bigint, brand string",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the Parquet warehouse in ``data_dir``, falling back to ``<data_dir>/<table>.parquet``.

    The fallback uses the declared schema for tables in ``SCHEMAS`` to avoid schema inference.
    """
    warehouse = ParquetWarehouse(spark, data_dir)
    if warehouse.has_table(table):
        return warehouse.read(table)
    reader = spark.read.schema(SCHEMAS[table]) if table in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{table}.parquet")


def read_payloads(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read raw text payloads, repartitioning small scans since highly compressed files are still costly to parse."""
    return repartition_small_scan(read_table(spark, data_dir, table))


def read_prices(spark: SparkSession, data_dir: str, shop: Shop = MARKET) -> DataFrame:
    """Read a shop's price observations from its warehouse table."""
    return read_table(spark, data_dir, shop.prices_table)


def read_all_prices(
    spark: SparkSession, data_dir: str, shops: Iterable[Shop] = WAREHOUSE_SHOPS
) -> DataFrame:
    """Read the price observations of several shops, adding the shop name as ``source``."""
    return union_all(
        read_prices(spark, data_dir, shop).withColumn("source", lit(shop.name))
        for shop in shops
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
