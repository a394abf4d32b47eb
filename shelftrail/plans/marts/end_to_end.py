"""The end-to-end pipeline: raw feed, staging, warehouse, star schema and data quality tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from shelftrail.plans.marts.facts import (
    latest_prices,
    normalise_observations,
    filter_with_dimension_keys,
)
from shelftrail.plans.marts.store import Mart
from shelftrail.plans.staging.stage import StagingArea
from shelftrail.plans.warehouse.loads import warehouse_rows
from shelftrail.session import resolve_output_dir, run_concurrently
from shelftrail.shops import MARKET, Shop
from shelftrail.sources.tables import read_table
from shelftrail.sources.warehouse import ParquetWarehouse


def run_pipeline(feed: DataFrame, shop: Shop, base_dir: str) -> DataFrame:
    """Load a full raw feed into a daily star schema, test it and return the facts with their dimension attributes.

    Each step reads the previous step's output under ``base_dir`` and is idempotent, so the pipeline
    can be rerun after a failure at any point.
    """
    spark = feed.sparkSession
    staging = StagingArea(spark, f"{base_dir}/staging")
    staging.stage_feed(feed, shop)

    warehouse = ParquetWarehouse(spark, f"{base_dir}/warehouse")
    warehouse.load(
        warehouse_rows(staging.records(shop), shop), shop.prices_table, "replace"
    )

    mart = Mart(spark, f"{base_dir}/marts/{shop.name}")
    rows = normalise_observations(warehouse.read(shop.prices_table), shop).filter(
        isnotnull("price")
    )
    date_range = rows.agg(
        F.min("created_at").cast("date"), F.max("created_at").cast("date")
    )
    (start, end), calendar, _ = run_concurrently(
        spark, date_range.first, mart.write_calendar, lambda: mart.load_dimensions(rows)
    )
    if start is not None:
        facts = latest_prices(rows, "day", ties=("price", "brand", "category"))
        mart.load_facts(filter_with_dimension_keys(facts), start, end)
    mart.test()

    enriched_facts = mart.described_facts().join(calendar, "date_id", "left")
    return enriched_facts.select(
        "date_id", "url_hash", "price", "brand", "category", "category_1", "month_year"
    )


def feed_to_mart_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline from the raw marketplace feed to a tested star schema; see :func:`run_pipeline`."""
    return run_pipeline(
        read_table(spark, data_dir, MARKET.feed_table),
        MARKET,
        resolve_output_dir(spark, output_dir),
    )
