"""Feed schemas and staging configuration for the tracked shops."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from shelftrail.functions.times import TIME_FORMAT


@dataclass(frozen=True)
class Shop:
    """One source of price observations.

    ``feed_fields`` maps each JSON field of the feed to its Spark type. Staging converts
    ``text_fields`` to trimmed strings and parses ``time_fields`` as timestamps, using the first matching
    Spark pattern in ``time_formats``. ``category_path`` is the column that holds the
    '/'-separated category. ``staged_only`` lists staged columns that warehouse loads exclude by default.
    """

    name: str
    feed_fields: Mapping[str, str]
    text_fields: Sequence[str]
    time_fields: Sequence[str] = ("created_at",)
    records_per_file: int = 1000
    category_path: str = "category"
    staged_only: Sequence[str] = ()
    time_formats: Sequence[str] = (TIME_FORMAT,)

    @property
    def prices_table(self) -> str:
        """The name of the warehouse table that holds the shop's observations."""
        return f"{self.name}_prices"

    @property
    def feed_table(self) -> str:
        """The name of the table that holds the raw records of the shop's feed files."""
        return f"{self.name}_feed"


def _string_fields(names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), "string")


MARKET = Shop(
    name="market",
    feed_fields={
        **_string_fields(
            "created_at sku brand category name price rating voters prev_price discount item_url"
        ),
        "sellerName": "string",
        "shippingInfo": "struct<zone:string,days:int>",
        "badges": "array<string>",
    },
    text_fields=("sku", "brand", "category", "name", "item_url"),
    staged_only=("seller_name", "shipping_info", "badges"),
)

GROCER = Shop(
    name="grocer",
    feed_fields={
        **_string_fields(
            "created_at source_id sku category name brand item_size price item_type stock_status "
            "no_of_stock category_hierarchy item_url origin supplier type"
        ),
        "availability_status": "boolean",
        "availability_max": "bigint",
    },
    text_fields=(
        "source_id sku category name brand item_size item_type stock_status category_hierarchy "
        "item_url origin supplier type availability_status availability_max"
    ).split(),
    category_path="category_hierarchy",
)

BABYSHOP = Shop(
    name="babyshop",
    feed_fields=_string_fields(
        "created_at category name sku price stock_status rating votes item_url"
    ),
    text_fields=("category", "name", "stock_status", "item_url"),
    records_per_file=100,
)

PHARMACY = Shop(
    name="pharmacy",
    feed_fields=_string_fields(
        "created_at name brand brand_match_ratio category link prev_price price item_url"
    ),
    text_fields=("name", "brand", "category", "item_url"),
    records_per_file=100,
)

ALL_SHOPS = (MARKET, GROCER, BABYSHOP, PHARMACY)

# The shops whose feeds are loaded into the warehouse and the marts.
WAREHOUSE_SHOPS = (MARKET, GROCER)


def select_shops(
    shops: Iterable[Shop], names: Iterable[str] | None = None
) -> list[Shop]:
    """Filter ``shops`` by name, or return all of them if no names are given."""
    selected_names = set(names or ())
    return [shop for shop in shops if not selected_names or shop.name in selected_names]


def read_shops(spark: SparkSession, path: str) -> list[Shop]:
    """Read shop definitions from a JSON array of :class:`Shop` fields, on any file system."""
    text = spark.read.text(path, wholetext=True).first().value
    return [Shop(**fields) for fields in json.loads(text)]
