"""The reporting extract: every product's latest record, in a common schema for all shops."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelftrail.functions.text import without_trailing_slash
from shelftrail.functions.times import repair_timestamp
from shelftrail.operators.columns import (
    add_hash_keys,
    conform_columns,
    fill_from,
    with_load_time,
)
from shelftrail.operators.dedup import filter_to_max_date
from shelftrail.session import resolve_output_dir
from shelftrail.shops import WAREHOUSE_SHOPS
from shelftrail.sources.parquet import write_by_date
from shelftrail.sources.tables import read_table, union_all

_COLUMN_MAPPING = {
    "item_url": "url",
    "created_at": "observed_at",
    "name": "product_name",
    "category_path": "category",
    "price": "price",
    "stock_status": "stock_status",
    "file_name": "file_name",
}
_OUTPUT_COLUMNS = [
    "source",
    "product_key",
    "url",
    "observed_at",
    "product_name",
    "category",
    "price",
    "stock_status",
]


def _conform_feed(feed: DataFrame, source: str) -> DataFrame:
    cleaned = fill_from(
        feed.dropna(subset="item_url"),
        {"category_path": ["category_hierarchy", "category"]},
    )
    return conform_columns(cleaned, _COLUMN_MAPPING).withColumns(
        {
            "source": lit(source),
            "url": without_trailing_slash("url"),
            "observed_at": repair_timestamp("observed_at"),
        }
    )


def latest_product_records(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the deduplicated records at each product's latest timestamp, given ``{source: raw feed}``.

    A product is keyed by source and URL, trimmed and without a trailing slash. Each record includes the first
    ``source_file`` (by name) that contains it, and the timestamp of this run as ``last_updated``.
    """
    records = union_all(_conform_feed(feed, source) for source, feed in feeds.items())
    latest = add_hash_keys(
        filter_to_max_date(records, ["source", "url"], "observed_at"),
        {"product_key": ["source", "url"]},
    )
    return with_load_time(
        latest.groupBy(_OUTPUT_COLUMNS).agg(F.min("file_name").alias("source_file"))
    )


def reporting_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the output of :func:`latest_product_records`, partitioned by year, month and day."""
    feeds = {
        shop.name: read_table(spark, data_dir, shop.feed_table)
        for shop in WAREHOUSE_SHOPS
    }
    path = f"{resolve_output_dir(spark, output_dir)}/latest_products"
    return write_by_date(latest_product_records(feeds), path, "observed_at").drop(
        "source_file", "last_updated"
    )
