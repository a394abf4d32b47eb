"""Monitor field coverage to detect changes in a shop's page layout.

Layout changes fail silently: a selector stops matching and its field is left empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnotnull, lit, to_date

from shelftrail.functions.text import empty_to_null
from shelftrail.plans.extraction.babyshop import babyshop_blocks
from shelftrail.plans.extraction.export import EXTRACTIONS, Extraction
from shelftrail.plans.extraction.grocer import grocer_products
from shelftrail.plans.extraction.market import market_cards
from shelftrail.plans.extraction.pharmacy import pharmacy_cards
from shelftrail.shops import BABYSHOP, GROCER, MARKET, PHARMACY
from shelftrail.sources.tables import read_payloads, union_all

# Exclude defaults and matched brands: they don't come from the page and would mask layout changes.
_RAW_EXTRACTORS = {
    MARKET.name: market_cards,
    GROCER.name: partial(grocer_products, with_defaults=False),
    BABYSHOP.name: partial(babyshop_blocks, with_defaults=False),
    PHARMACY.name: pharmacy_cards,
}


def field_coverage(products: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count ``pages``, ``products`` and non-empty values (``filled``) per day and ``field``.

    A page without products is represented by one input row with a null ``position``. ``share`` is the
    fill rate, or 0 on days without products.
    """
    is_product = isnotnull("position")
    fill_counts = [
        count_if(is_product & empty_to_null(col(name).cast("string")).isNotNull())
        for name in fields
    ]
    daily_counts = products.groupBy(to_date("created_at").alias("day")).agg(
        count_if(~is_product | (col("position") == 1)).alias("pages"),
        F.count("position").alias("products"),
        *(count.alias(name) for name, count in zip(fields, fill_counts)),
    )
    field_counts = daily_counts.unpivot(
        ["day", "pages", "products"], list(fields), "field", "filled"
    )
    return field_counts.withColumn(
        "share", col("filled") / greatest("products", lit(1))
    )


def extraction_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of each extracted field per shop and day; see :func:`field_coverage`.

    Includes incomplete products that the export skips.
    """

    def compute_shop_coverage(extraction: Extraction) -> DataFrame:
        products = _RAW_EXTRACTORS[extraction.shop.name](
            read_payloads(spark, data_dir, extraction.table)
        )
        fields = products.drop(
            extraction.page_id, "position", "created_at", "skip_reason"
        ).columns
        return field_coverage(products, fields).select(
            lit(extraction.shop.name).alias("source"), "*"
        )

    return union_all(map(compute_shop_coverage, EXTRACTIONS.values()))
