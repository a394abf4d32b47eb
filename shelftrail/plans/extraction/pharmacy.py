"""Parse products and brand lists from the pharmacy's responses, which embed HTML in double-encoded JSON.

A response is used only if both JSON layers are valid and its status is 'success'.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnotnull,
    isnull,
    lower,
    max_by,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from shelftrail.functions.documents import parse_document
from shelftrail.functions.markup import FieldSelector, select_blocks
from shelftrail.functions.numbers import price_text
from shelftrail.functions.text import empty_to_null
from shelftrail.operators.brand_match import best_weighted_brand, closest_brand
from shelftrail.operators.skew import join_lookup
from shelftrail.session import checkpoint, map_concurrently
from shelftrail.sources.tables import read_payloads, union_all

# Selectors for product cards, the fields within each card, and the attributes of brand list items.
_CARD = "div.col-sm-4"
_CARD_PARTS = {
    "name": FieldSelector("h2.prd-titlel a", "title"),
    "link": FieldSelector("h2.prd-titlel a", "href"),
    "category": FieldSelector("div.product-item", "data-category"),
    "price": FieldSelector("div.price"),
    "prev_price": FieldSelector("div.pricesale"),
    "item_url": FieldSelector("a.prd-description", "href"),
}
_BRAND_PARTS = {
    "brand_id": FieldSelector(attribute="data-brandid"),
    "brand": FieldSelector(attribute="data-name"),
}


def _parse_payloads(responses: DataFrame) -> DataFrame:
    inner_json = parse_document("body", "struct<d: string>")["d"]
    payload = parse_document(
        inner_json, "struct<status: string, products: string, brands: string>"
    )
    return responses.select("response_id", "fetched_at", payload.alias("payload"))


def _payload_fragment(field: str) -> Column:
    return when(col("payload.status") == "success", col("payload")[field])


def pharmacy_cards(responses: DataFrame) -> DataFrame:
    """Extract one row per product card. ``skip_reason`` flags cards missing a name and responses without cards."""
    cards = posexplode_outer(
        select_blocks(_payload_fragment("products"), _CARD, _CARD_PARTS)
    ).alias("index", "card")
    skip_reason = when(isnull("index"), "no_products").when(
        isnull("card.name"), "no_name"
    )
    exploded_df = _parse_payloads(responses).select("response_id", "fetched_at", cards)
    return exploded_df.select(
        "response_id",
        (col("index") + 1).alias("position"),
        col("fetched_at").alias("created_at"),
        "card.name",
        "card.category",
        "card.link",
        price_text(empty_to_null("card.prev_price")).alias("prev_price"),
        price_text(empty_to_null("card.price")).alias("price"),
        "card.item_url",
        skip_reason.alias("skip_reason"),
    )


def brand_entries(responses: DataFrame) -> DataFrame:
    """Extract one row per brand list item, with its ``index``, ``brand_id`` and ``brand``."""
    entries = posexplode(
        select_blocks(_payload_fragment("brands"), "li", _BRAND_PARTS)
    ).alias("index", "entry")
    exploded_df = _parse_payloads(responses).select(
        "response_id", "fetched_at", entries
    )
    return exploded_df.select("response_id", "fetched_at", "index", "entry.*")


def brand_names(responses: DataFrame) -> DataFrame:
    """Return the distinct lowercase ``brand`` values across all brand lists."""
    return brand_entries(responses).select(lower("brand").alias("brand")).distinct()


def brand_dictionary(responses: DataFrame) -> DataFrame:
    """Return the latest name for each brand ID. IDs remain stable when brands are renamed.

    ``names`` counts the distinct names per ID, and ``responses`` counts the responses that list it.
    """
    entries = brand_entries(responses).dropna(subset=["brand_id", "brand"])
    return entries.groupBy("brand_id").agg(
        max_by("brand", struct("fetched_at", "response_id", "index")).alias("brand"),
        F.max("fetched_at").alias("last_seen"),
        count_distinct("brand").alias("names"),
        count_distinct("response_id").alias("responses"),
    )


def pharmacy_products(
    responses: DataFrame,
    match: Callable[[DataFrame, DataFrame], DataFrame] = closest_brand,
) -> DataFrame:
    """Enrich product cards, which have no brand field, with the best match from the shop's brand lists.

    ``match`` is an operator from :mod:`shelftrail.operators.brand_match`; its score is returned as
    ``brand_match_ratio``.
    """
    spark = responses.sparkSession
    cards, brands = map_concurrently(
        spark, checkpoint, [pharmacy_cards(responses), brand_names(responses)]
    )
    named_df = cards.filter(isnotnull("name"))
    unnamed_df = cards.filter(isnull("name"))
    matches = match(named_df, brands).withColumnRenamed("score", "brand_match_ratio")
    leading_columns = ["response_id", "position", "created_at", *matches.columns]
    other_columns = [name for name in cards.columns if name not in leading_columns]
    return union_all([join_lookup(named_df, matches, ["name"]), unnamed_df]).select(
        *leading_columns, *other_columns
    )


def brand_match_weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each distinct pharmacy product name to the brand with the highest weighted score (0 to 100).

    The pharmacy crawler writes the same score to its feeds, so the result can be used to validate
    historical feeds. Ties go to the longest brand name, then the first.
    """
    responses = read_payloads(spark, data_dir, "pharmacy_responses")
    matches = best_weighted_brand(
        pharmacy_cards(responses).dropna(subset="name"), brand_names(responses)
    )
    return matches.withColumnRenamed("score", "brand_match_ratio")


def pharmacy_brand_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of the pharmacy's brand IDs and current names; see :func:`brand_dictionary`."""
    return brand_dictionary(read_payloads(spark, data_dir, "pharmacy_responses"))
