"""Validation checks for incoming feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, trim, when

from shelftrail.operators.asof import join_as_of
from shelftrail.plans.feed_typing import readable_prices, with_typed_fields
from shelftrail.plans.observations import priced_observations
from shelftrail.session import resolve_output_dir, run_concurrently
from shelftrail.sources.parquet import overwrite_and_read
from shelftrail.sources.tables import read_payloads, read_prices, read_table, union_all

_REPORT_COLUMNS = [
    "file_name",
    "item_url",
    "created_at",
    "price",
    "prev_price",
    "voters",
    "rating",
    "discount",
]


def with_reject_reason(feed: DataFrame) -> DataFrame:
    """Return the typed feed with its ``raw`` values and the first failed check, if any, as ``reject_reason``."""
    typed_feed = with_typed_fields(feed.withColumn("raw", struct(*feed.columns)))
    reason = (
        when(coalesce(trim("item_url"), lit("")) == "", "no_url")
        .when(isnull("created_at"), "bad_time")
        .when(coalesce("price", lit(0)) == 0, "bad_price")
    )
    return typed_feed.withColumn("reject_reason", reason)


def validate_and_quarantine(feed: DataFrame, output_dir: str) -> DataFrame:
    """Write valid rows to ``<output_dir>/accepted`` and the rest to ``<output_dir>/quarantine``; return their union.

    Quarantined rows keep their raw values, so that they can be fixed and reprocessed.
    """
    validated = with_reject_reason(feed)
    is_valid = isnull("reject_reason")
    tables = run_concurrently(
        feed.sparkSession,
        lambda: overwrite_and_read(
            validated.filter(is_valid).drop("raw", "reject_reason"),
            f"{output_dir}/accepted",
        ),
        lambda: overwrite_and_read(
            validated.filter(~is_valid), f"{output_dir}/quarantine"
        ),
    )
    return union_all(tables)


def compare_with_known_prices(
    feed: DataFrame, observations: DataFrame, factor: int = 2
) -> DataFrame:
    """As-of join each distinct feed price to the product's latest warehouse price at or before its timestamp.

    ``suspect`` is true if the prices differ by more than a factor of ``factor``, and null if there is no match.
    """
    feed_prices = readable_prices(feed).distinct()
    history = priced_observations(observations).select("url", "created_at", "price")
    price = col("price").cast("bigint")
    known_price = col("known.price").cast("bigint")
    return join_as_of(feed_prices, history, ["url"], "created_at").select(
        *feed_prices.columns,
        col("known.created_at").alias("known_at"),
        col("known.price").alias("known_price"),
        ((price > known_price * factor) | (price * factor < known_price)).alias(
            "suspect"
        ),
    )


def feed_typing_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the marketplace feed's numeric strings and quarantine invalid rows; see :func:`validate_and_quarantine`."""
    validated = validate_and_quarantine(
        read_payloads(spark, data_dir, "market_feed"),
        resolve_output_dir(spark, output_dir),
    )
    return validated.select(*_REPORT_COLUMNS, "reject_reason")


def feed_price_asof_check(
    spark: SparkSession, data_dir: str, factor: int = 2
) -> DataFrame:
    """Flag marketplace feed prices that deviate sharply from known prices; see :func:`compare_with_known_prices`."""
    return compare_with_known_prices(
        read_table(spark, data_dir, "market_feed"), read_prices(spark, data_dir), factor
    )
