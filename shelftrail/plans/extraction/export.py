"""Run the shops' extractions and export their records as feed files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, isnull, json_array_length, lit

from shelftrail.functions.times import as_file_date
from shelftrail.plans.extraction.babyshop import babyshop_blocks
from shelftrail.plans.extraction.grocer import grocer_products
from shelftrail.plans.extraction.market import market_cards
from shelftrail.plans.extraction.pharmacy import pharmacy_products
from shelftrail.session import (
    checkpoint,
    map_concurrently,
    resolve_output_dir,
    run_concurrently,
)
from shelftrail.shops import BABYSHOP, GROCER, MARKET, PHARMACY, Shop
from shelftrail.sources.feeds import write_feed
from shelftrail.sources.landing import FeedFolder
from shelftrail.sources.parquet import write_parquet
from shelftrail.sources.tables import read_payloads, read_table, union_all

log = logging.getLogger(__name__)


class Extraction(NamedTuple):
    """Extraction config for a shop: its source table, page ID column and parser.

    ``parse`` returns one row per product, with the page ID, the product's ``position`` on the page,
    the extracted fields, and a ``skip_reason`` that is null for valid records.
    """

    shop: Shop
    table: str
    page_id: str
    parse: Callable[[DataFrame], DataFrame]


EXTRACTIONS = {
    MARKET.name: Extraction(MARKET, "market_pages", "page_id", market_cards),
    GROCER.name: Extraction(GROCER, "grocer_responses", "response_id", grocer_products),
    BABYSHOP.name: Extraction(BABYSHOP, "babyshop_pages", "page_id", babyshop_blocks),
    PHARMACY.name: Extraction(
        PHARMACY, "pharmacy_responses", "response_id", pharmacy_products
    ),
}


def export_pages(
    pages: DataFrame, extraction: Extraction, output_dir: str
) -> DataFrame:
    """Parse one shop's pages, then export and return the valid records.

    Feed files are written to ``<output_dir>/landing/<shop>``. Incomplete products and pages without
    products don't fail the run; they are recorded with a skip reason in ``<output_dir>/skipped/<shop>``.
    """
    shop = extraction.shop
    key_columns = [extraction.page_id, "position"]
    parsed_df = checkpoint(extraction.parse(pages))
    valid_df = parsed_df.filter(isnull("skip_reason")).drop("skip_reason")
    skipped_df = parsed_df.filter(isnotnull("skip_reason")).select(
        *key_columns, "skip_reason", as_file_date("created_at").alias("file_date")
    )
    run_concurrently(
        pages.sparkSession,
        lambda: write_feed(
            valid_df,
            f"{output_dir}/landing",
            shop.name,
            key_columns,
            shop.records_per_file,
        ),
        lambda: write_parquet(
            skipped_df,
            f"{output_dir}/skipped/{shop.name}",
            ["file_date"],
            only_written_folders=True,
        ),
    )
    log.info("exported the feed of %s to %s/landing", shop.name, output_dir)
    return valid_df


def _extract(
    spark: SparkSession, data_dir: str, shop_name: str, output_dir: str | None
) -> DataFrame:
    extraction = EXTRACTIONS[shop_name]
    return export_pages(
        read_payloads(spark, data_dir, extraction.table),
        extraction,
        resolve_output_dir(spark, output_dir),
    )


def extract_market_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract product records from the marketplace's listing pages and export them as feed files."""
    return _extract(spark, data_dir, MARKET.name, output_dir)


def extract_grocer_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract product records from the grocer's JSON responses and export them as feed files."""
    return _extract(spark, data_dir, GROCER.name, output_dir)


def extract_babyshop_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract product records from the baby shop's collection pages and export them as feed files."""
    return _extract(spark, data_dir, BABYSHOP.name, output_dir)


def extract_pharmacy_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract product records from the pharmacy's responses, match their brands and export them as feed files."""
    return _extract(spark, data_dir, PHARMACY.name, output_dir)


def export_totals(pages: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Count fetched pages, exported records and exported files for each fetch date."""
    page_counts = pages.groupBy(as_file_date("fetched_at").alias("file_date")).agg(
        count("*").alias("pages")
    )
    export_counts = feed_files.groupBy("file_date").agg(
        F.sum(json_array_length("content")).alias("records"), count("*").alias("files")
    )
    return page_counts.join(export_counts, "file_date", "left").fillna(0)


def extract_all_shops(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shops: Iterable[str] = (),
) -> DataFrame:
    """Run extraction for ``shops`` (all by default) and count pages, records and files per shop and day.

    Records and files are counted by reading the exported files back.
    """
    shop_names = list(dict.fromkeys(shops or EXTRACTIONS))
    if unknown_shops := [name for name in shop_names if name not in EXTRACTIONS]:
        raise ValueError(
            f"no extraction for {unknown_shops}; choose from {list(EXTRACTIONS)}"
        )
    output_path = resolve_output_dir(spark, output_dir)

    def extract_and_count(shop_name: str) -> DataFrame:
        _extract(spark, data_dir, shop_name, output_path)
        pages = read_table(spark, data_dir, EXTRACTIONS[shop_name].table)
        feed_files = FeedFolder(spark, f"{output_path}/landing", shop_name).read()
        return export_totals(pages, feed_files).select(
            lit(shop_name).alias("source"), "*"
        )

    return union_all(map_concurrently(spark, extract_and_count, shop_names))
