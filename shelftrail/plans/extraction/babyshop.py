"""Parse product blocks from the baby shop's collection pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract,
    replace,
    when,
)

from shelftrail.functions.markup import FieldSelector, select_blocks
from shelftrail.functions.numbers import price_text
from shelftrail.functions.text import empty_to_null, strip_whitespace

COLLECTIONS = "https://babyshop.example/collections"
DEFAULT_STOCK_STATUS = "In store"

# CSS selectors for product blocks and the fields within each block.
_BLOCK = ".product-details"
_BLOCK_PARTS = {
    "href": FieldSelector("a.product-info__caption", "href"),
    "name": FieldSelector("span.title"),
    "sku": FieldSelector("div.shop-reviews span", "data-id"),
    "price": FieldSelector("span.money"),
    "badge": FieldSelector("div.sold_out"),
    "rating": FieldSelector("div.prev-badge", "data-average-rating"),
    "votes": FieldSelector("div.prev-badge", "data-number-of-reviews"),
}


def babyshop_blocks(pages: DataFrame, with_defaults: bool = True) -> DataFrame:
    """Extract one row per product block.

    Blocks have no category field, so it is derived from the page URL. A stock badge appears only when
    there is an availability issue. ``skip_reason`` flags incomplete blocks and pages without blocks.
    """
    blocks = posexplode_outer(select_blocks("html", _BLOCK, _BLOCK_PARTS)).alias(
        "index", "block"
    )
    skip_reason = (
        when(isnull("index"), "no_products")
        .when(isnull("block.name"), "no_name")
        .when(isnull("block.price"), "no_price")
        .when(isnull("block.href"), "no_link")
    )
    default_status = lit(DEFAULT_STOCK_STATUS if with_defaults else None)
    return pages.select("page_id", "url", "fetched_at", blocks).select(
        "page_id",
        (col("index") + 1).alias("position"),
        col("fetched_at").alias("created_at"),
        empty_to_null(regexp_extract("url", r"collections/([\w+-]+)", 1)).alias(
            "category"
        ),
        strip_whitespace("block.name").alias("name"),
        "block.sku",
        price_text("block.price", decimals=False).alias("price"),
        coalesce(empty_to_null(strip_whitespace("block.badge")), default_status).alias(
            "stock_status"
        ),
        empty_to_null("block.rating").alias("rating"),
        empty_to_null("block.votes").alias("votes"),
        concat(lit(COLLECTIONS), replace("block.href", lit("/collections"))).alias(
            "item_url"
        ),
        skip_reason.alias("skip_reason"),
    )
