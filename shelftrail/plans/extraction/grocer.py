"""Parse products from the grocer's JSON responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    posexplode_outer,
    when,
)

from shelftrail.functions.documents import parse_document
from shelftrail.functions.numbers import price_text
from shelftrail.functions.text import empty_to_null

SITE = "https://grocer.example"

# Read products as JSON strings first so that a type mismatch nulls only the affected field.
RESPONSE_SCHEMA = "struct<products: array<string>, pagination: string>"
PAGINATION_SCHEMA = "totalPages bigint, currentPage bigint"
PRODUCT_SCHEMA = """
    id string, ean string, name string, size string, type string, productOrigin string,
    supplier string, productCategoriesHearchi string, isExpress boolean, VAT string,
    category array<struct<name: string>>,
    brand struct<name: string>,
    price struct<formattedValue: string>,
    stock struct<stockLevelStatus: string, value: string>,
    links struct<productUrl: struct<href: string>>,
    availability struct<isAvailable: boolean, max: bigint>
"""


def parse_response_products(responses: DataFrame) -> DataFrame:
    """Return one row per parsed ``product``. Responses without products yield one row with a null ``position``."""
    products = posexplode_outer(
        parse_document("body", RESPONSE_SCHEMA)["products"]
    ).alias("index", "text")
    return responses.select("response_id", "fetched_at", products).select(
        "response_id",
        (col("index") + 1).alias("position"),
        col("fetched_at").alias("created_at"),
        from_json("text", PRODUCT_SCHEMA).alias("product"),
    )


def grocer_products(responses: DataFrame, with_defaults: bool = True) -> DataFrame:
    """Extract flattened product records. Defaults apply only when the parent struct is null."""
    product = col("product")

    def get_field_or_default(parent: str, field: str, default: object) -> Column:
        value = product[parent][field]
        return (
            when(product[parent].isNull(), lit(default)).otherwise(value)
            if with_defaults
            else value
        )

    return parse_response_products(responses).select(
        "response_id",
        "position",
        "created_at",
        product["id"].alias("source_id"),
        product["ean"].alias("sku"),
        get(product["category"], 0)["name"].alias("category"),
        product["name"].alias("name"),
        product["brand"]["name"].alias("brand"),
        product["size"].alias("item_size"),
        price_text(
            empty_to_null(get_field_or_default("price", "formattedValue", "00")),
            decimals=False,
        ).alias("price"),
        product["type"].alias("item_type"),
        get_field_or_default("stock", "stockLevelStatus", "outOfStock").alias(
            "stock_status"
        ),
        get_field_or_default("stock", "value", "0").alias("no_of_stock"),
        product["productCategoriesHearchi"].alias("category_hierarchy"),
        concat(lit(SITE), empty_to_null(product["links"]["productUrl"]["href"])).alias(
            "item_url"
        ),
        product["productOrigin"].alias("origin"),
        product["supplier"].alias("supplier"),
        product["type"].alias("type"),
        get_field_or_default("availability", "isAvailable", False).alias(
            "availability_status"
        ),
        get_field_or_default("availability", "max", 0).alias("availability_max"),
        when(isnull("position"), "no_products").alias("skip_reason"),
    )
