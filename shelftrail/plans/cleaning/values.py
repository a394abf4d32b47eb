"""Row-level transformations that cast, fill, clean and hash values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelftrail.functions.numbers import parse_double, price_text
from shelftrail.functions.text import file_date, without_trailing_slash
from shelftrail.operators.casting import cast_columns
from shelftrail.operators.columns import add_hash_keys, fill_from
from shelftrail.sources.tables import read_table

# Shared by feeds with different schemas, so it may list columns and types that don't apply here.
FEED_TYPES = {
    "int": ["price", "no_of_stock"],
    "double": ["rating"],
    "date": ["file_date"],
    "timestamp": ["created_at"],
    "money": ["discount"],
}


def typed_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast marketplace feed columns to their configured types. Unparseable values become null."""
    feed = read_table(spark, data_dir, "market_feed").withColumn(
        "file_date", file_date("file_name")
    )
    return cast_columns(
        feed.select(
            "item_url", "file_date", "created_at", "price", "rating", "discount"
        ),
        FEED_TYPES,
    )


def epoch_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the grocer's offer end times from epoch seconds to a formatted UTC timestamp and a date."""
    offers = read_table(spark, data_dir, "grocer_catalog").select(
        "source_id", "fetched_at", "offer_ends"
    )
    return cast_columns(offers, {"epoch": ["offer_ends"]})


def coalesce_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each catalog product's name and effective price from the first valid fallback column."""
    fallback_columns = {
        "pay_price": ["price.offer", "price.regular"],
        "name": ["title", "brand.name", "source_id"],
    }
    filled_df = fill_from(
        read_table(spark, data_dir, "grocer_catalog"), fallback_columns
    )
    return filled_df.select("source_id", "fetched_at", "name", "pay_price")


def clean_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's product URLs alongside a trimmed version without the trailing slash."""
    feed = read_table(spark, data_dir, "market_feed")
    return feed.select(
        "file_name", "item_url", without_trailing_slash("item_url").alias("clean_url")
    )


def md5_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add MD5 hash keys to each feed record: a SKU key and the current and legacy product keys."""
    product_columns = ["brand", "name"]
    feed = read_table(spark, data_dir, "market_feed").select("sku", *product_columns)
    keyed_df = add_hash_keys(feed, {"sku_key": ["sku"], "product_key": product_columns})
    return add_hash_keys(
        keyed_df, {"product_key_first": product_columns}, first_only=True
    )


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the amount from the feed's raw ``prev_price`` strings, with and without decimals."""
    prices = read_table(spark, data_dir, "market_feed").select(
        "item_url",
        "prev_price",
        price_text("prev_price").alias("price_text"),
        price_text("prev_price", decimals=False).alias("whole_text"),
    )
    return prices.withColumn("amount", parse_double("price_text"))
