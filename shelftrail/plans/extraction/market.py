"""Parse product cards from the marketplace's listing pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, get, isnull, lit, posexplode_outer, when

from shelftrail.functions.markup import FieldSelector, select_blocks
from shelftrail.functions.numbers import price_text

SITE = "https://market.example"

# CSS selectors for product cards and the fields within each card.
_CARD = "section.card article.c-prd"
_CARD_PARTS = {
    "link_class": FieldSelector("a.core", "class"),
    "href": FieldSelector("a.core", "href"),
    "sku": FieldSelector("a.core", "data-id"),
    "brand": FieldSelector("a.core", "data-brand"),
    "category": FieldSelector("a.core", "data-category"),
    "name": FieldSelector("h3.name"),
    "price": FieldSelector("div.prc"),
    "rating": FieldSelector("div.stars"),
    "voters": FieldSelector("div.rev"),
    "prev_price": FieldSelector("div.old"),
    "discount": FieldSelector("div._dsct"),
}


def market_cards(pages: DataFrame) -> DataFrame:
    """Extract one row per product card in the main listing, excluding ads elsewhere on the page.

    Only the price is normalized to a numeric string. Other fields are left raw for staging to clean.
    ``skip_reason`` flags cards missing a link or price and pages without cards.
    """
    cards = posexplode_outer(select_blocks("html", _CARD, _CARD_PARTS)).alias(
        "index", "card"
    )
    skip_reason = (
        when(isnull("index"), "no_products")
        .when(isnull("card.link_class"), "no_link")
        .when(isnull("card.price"), "no_price")
    )
    return pages.select("page_id", "fetched_at", cards).select(
        "page_id",
        (col("index") + 1).alias("position"),
        col("fetched_at").alias("created_at"),
        "card.sku",
        "card.brand",
        "card.category",
        "card.name",
        price_text("card.price").alias("price"),
        "card.rating",
        "card.voters",
        "card.prev_price",
        "card.discount",
        concat(lit(SITE), "card.href").alias("item_url"),
        skip_reason.alias("skip_reason"),
    )


def next_page_url(html: Column | str) -> Column:
    """Return the URL of a listing page's first 'Next Page' link, or null if there is none."""
    links = select_blocks(
        html, 'a[aria-label="Next Page"]', {"href": FieldSelector(attribute="href")}
    )
    return concat(lit(SITE), get(links, 0)["href"])
