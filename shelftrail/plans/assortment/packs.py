"""Pack size changes and unit price rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnotnull, lag, row_number, trim, when

from shelftrail.functions.numbers import parse_pack_size
from shelftrail.operators.dedup import latest_per_key, latest_state_per_key
from shelftrail.operators.skew import join_lookup
from shelftrail.plans.observations import priced_observations, product_observations
from shelftrail.session import checkpoint
from shelftrail.shops import GROCER
from shelftrail.sources.tables import read_prices

MAX_STALENESS_DAYS = 30


def with_quantity(observations: DataFrame, *extra_columns: str) -> DataFrame:
    """Return priced rows whose ``item_size`` parses to a positive ``quantity`` and a ``unit`` (g, ml or pcs).

    Sizes have low cardinality, so each is parsed once and joined back. ``extra_columns`` are passed through.
    """
    parsed_sizes = (
        observations.select("item_size")
        .distinct()
        .withColumn("size", parse_pack_size("item_size"))
    )
    prices = priced_observations(observations).select(
        "url", "day", "created_at", "price", "item_size", *extra_columns
    )
    return (
        join_lookup(prices, parsed_sizes, ["item_size"])
        .select("*", "size.*")
        .filter("quantity > 0")
    )


def size_changes(observations: DataFrame) -> DataFrame:
    """Return the days on which a product's pack size differs from its previous one in the same unit.

    ``unit_price_ratio`` is the current unit price divided by the previous one. ``hidden_rise`` flags
    shrinkflation: a smaller pack at the same or a higher price.
    """
    window = Window.partitionBy("url", "unit").orderBy("day")
    with_previous = latest_per_key(
        with_quantity(observations), ["url", "unit", "day"], ["price", "quantity"]
    ).withColumns(
        {
            "previous_quantity": lag("quantity").over(window),
            "previous_price": lag("price").over(window),
        }
    )
    price = col("price")
    previous_price = col("previous_price")
    quantity = col("quantity")
    previous_quantity = col("previous_quantity")
    return with_previous.filter(quantity != previous_quantity).select(
        "url",
        "unit",
        "day",
        quantity.cast("double"),
        previous_quantity.cast("double"),
        price,
        previous_price,
        (
            (price / quantity.cast("double"))
            / (previous_price / previous_quantity.cast("double"))
        ).alias("unit_price_ratio"),
        ((quantity < previous_quantity) & (price >= previous_price)).alias(
            "hidden_rise"
        ),
    )


def lowest_unit_prices(
    observations: DataFrame, top: int = 5, max_staleness_days: int = MAX_STALENESS_DAYS
) -> DataFrame:
    """Return the ``top`` cheapest products per category and unit, ranked by their latest ``unit_price``.

    Unit prices are per kilogram, litre or piece, with ties broken by URL. A product is excluded if its latest
    observation is out of stock or more than ``max_staleness_days`` older than the latest day in the data.
    """
    latest_observations = checkpoint(
        latest_per_key(
            product_observations(observations), ["url"], ["stock_status"]
        ).select("url", col("day").alias("last_seen"), "stock_status")
    )
    staleness_days = datediff(
        latest_observations.agg(F.max("last_seen")).scalar(), "last_seen"
    )
    available = latest_observations.filter(
        (staleness_days <= max_staleness_days)
        & ~col("stock_status").eqNullSafe("outOfStock")
    )
    categorised = observations.filter(isnotnull("category")).withColumn(
        "category", trim("category")
    )
    latest_prices = latest_state_per_key(
        with_quantity(categorised, "category"),
        ["url"],
        ["price", "quantity", "unit", "category"],
    )
    quantity = col("quantity").cast("double")
    unit_factor = when(col("unit") == "pcs", 1.0).otherwise(1000.0)
    rank = row_number().over(
        Window.partitionBy("category", "unit").orderBy("unit_price", "url")
    )
    return (
        latest_prices.join(available, "url")
        .withColumn("unit_price", col("price") * unit_factor / quantity)
        .withColumn("rank", rank)
        .filter(col("rank") <= top)
        .select(
            "category",
            "unit",
            "rank",
            "url",
            "price",
            quantity,
            "unit_price",
            "last_seen",
            "stock_status",
        )
    )


def pack_size_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pack size changes for each of the grocer's product URLs; see :func:`size_changes`."""
    return size_changes(read_prices(spark, data_dir, GROCER))


def unit_price_ranking(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Rank the grocer's cheapest products per kilogram, litre or piece; see :func:`lowest_unit_prices`."""
    return lowest_unit_prices(read_prices(spark, data_dir, GROCER), top)
