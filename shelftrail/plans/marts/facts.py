"""Transform warehouse observations into fact rows with surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, md5, to_date, trim

from shelftrail.functions.keys import surrogate_key
from shelftrail.functions.text import product_url
from shelftrail.functions.times import epoch_seconds, midnight_seconds
from shelftrail.operators.dedup import latest_per_key
from shelftrail.shops import MARKET, Shop
from shelftrail.sources.tables import read_prices

FACT_KEY = "dateid_url_hash"

# Supported fact table grains: one row per product and day, or per product and second.
GRAINS = {"day": midnight_seconds, "second": epoch_seconds}

# Keep deduplication deterministic when timestamps are equal, regardless of read order.
TIE_BREAKERS = ("price", "brand_hash", "category_hash")

_VIEW_COLUMNS = [
    "url",
    "date_id",
    "url_hash",
    "price",
    "brand_hash",
    "category_hash",
    "created_at",
    "dateid_url_hash",
]


def filter_latest_day(observations: DataFrame) -> DataFrame:
    """Return the observations from the latest date in the input."""
    latest_day_start = observations.agg(
        F.max("created_at").cast("date").cast("timestamp_ntz")
    ).scalar()
    return observations.filter(col("created_at") >= latest_day_start)


def normalise_observations(observations: DataFrame, shop: Shop) -> DataFrame:
    """Drop observations with a null URL and normalise ``url``, ``brand`` and ``category`` for use as keys."""
    return observations.filter(isnotnull("item_url")).withColumns(
        {
            "url": product_url("item_url"),
            "brand": trim("brand"),
            "category": trim(shop.category_path),
        }
    )


def select_mart_rows(
    observations: DataFrame, shop: Shop, *extra_cols: str
) -> DataFrame:
    """Apply :func:`normalise_observations` and select the columns a mart needs, plus any ``extra_cols``."""
    return normalise_observations(observations, shop).select(
        "created_at", "url", "price", "brand", "category", *extra_cols
    )


def with_keys(df: DataFrame, grain: str) -> DataFrame:
    """Add the fact keys and ``day`` column to the output of :func:`normalise_observations`.

    ``date_id`` is the timestamp in epoch seconds, truncated to the grain. The other keys are MD5
    hashes, so they are deterministic across runs and engines and need no lookups.
    """
    derived_cols = {
        "day": to_date("created_at"),
        "date_id": GRAINS[grain]("created_at"),
        "brand_hash": md5("brand"),
        "category_hash": md5("category"),
    }
    return with_url_keys(df.withColumns(derived_cols))


def with_url_keys(df: DataFrame) -> DataFrame:
    """Add the hash keys derived from ``url``. Recomputing them after a shuffle avoids shuffling them."""
    return df.withColumns(
        {FACT_KEY: surrogate_key(col("date_id"), col("url")), "url_hash": md5("url")}
    )


def latest_prices(
    df: DataFrame,
    grain: str,
    ties: Sequence[str] = TIE_BREAKERS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the latest observation with a non-null price per product and ``grain`` interval, with fact keys.

    ``within`` lists additional columns to include in the deduplication key.
    """
    candidates = with_keys(df.filter(isnotnull("price")), grain)
    return with_url_keys(latest_per_key(candidates, ["date_id", "url", *within], ties))


def filter_with_dimension_keys(prices: DataFrame) -> DataFrame:
    """Keep the price rows whose brand and category foreign keys are both non-null.

    Dimensions are loaded from the same rows, so this is equivalent to an inner join with them.
    """
    return prices.dropna(subset=["brand_hash", "category_hash"])


def _price_view(observations: DataFrame, grain: str, view_name: str) -> DataFrame:
    snapshot = normalise_observations(filter_latest_day(observations), MARKET)
    prices = latest_prices(snapshot, grain).select(_VIEW_COLUMNS)
    prices.createOrReplaceTempView(view_name)
    return prices


def stg_prices_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the ``stg_prices_day`` view: each marketplace product's last price on the latest day."""
    return _price_view(read_prices(spark, data_dir), "day", "stg_prices_day")


def stg_prices_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the ``stg_prices_exact`` view: the latest day's marketplace prices by product and second."""
    return _price_view(read_prices(spark, data_dir), "second", "stg_prices_exact")
