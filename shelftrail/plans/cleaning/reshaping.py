"""Reshape tables to match the warehouse schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelftrail.operators.columns import (
    add_column_suffix,
    conform_columns,
    snake_case_names,
)
from shelftrail.operators.nested import arrays_to_rows, nested_as_json, structs_to_rows
from shelftrail.plans.extraction.grocer import parse_response_products
from shelftrail.sources.tables import read_payloads, read_prices, read_table

WAREHOUSE_LAYOUT = {
    "item_url": "product_url",
    "sku": "product_code",
    "name": "product_name",
    "price": "price_text",
    "supplier": "supplier_name",
    "stock_status": "stock_state",
}


def affix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suffix marketplace-specific columns to avoid name collisions with other shops."""
    prices = read_prices(spark, data_dir).select(
        "created_at", "item_url", "brand", "price", "prev_price"
    )
    return add_column_suffix(
        prices, "_market", ["brand", "price", "prev_price", "stock_status"]
    )


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the marketplace feed to the warehouse schema, filling missing columns with empty strings."""
    return conform_columns(read_table(spark, data_dir, "market_feed"), WAREHOUSE_LAYOUT)


def snake_case_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the grocer API's camelCase product fields to snake_case."""
    fields = (
        f"product.{name}"
        for name in (
            "id",
            "productOrigin",
            "productCategoriesHearchi",
            "isExpress",
            "VAT",
        )
    )
    products = parse_response_products(
        read_payloads(spark, data_dir, "grocer_responses")
    ).dropna(subset="position")
    return snake_case_names(
        products.select("response_id", "position", *fields), replace=("Hearchi", "Path")
    )


def nested_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the grocer catalog's nested columns to JSON strings for storage in a flat table."""
    return nested_as_json(read_table(spark, data_dir, "grocer_catalog"))


def explode_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the grocer's catalog to one row per product, category level and badge."""
    catalog = read_table(spark, data_dir, "grocer_catalog").select(
        "source_id", "fetched_at", "category", "badges"
    )
    return arrays_to_rows(catalog).withColumnRenamed("badges", "badge")


def unstack_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the grocer's catalog to one row per product, stock field and link."""
    catalog = read_table(spark, data_dir, "grocer_catalog").select(
        "source_id", "fetched_at", "stock", "links"
    )
    return structs_to_rows(catalog, labels={"links": "link"})
