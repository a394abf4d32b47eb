"""Analyze promotions: days on which a product's strikethrough price exceeds its selling price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    when,
)

from shelftrail.plans.observations import daily_window, daily_offers, lookback_window
from shelftrail.sources.tables import read_prices


def is_promoted() -> Column:
    """Return a non-null boolean column indicating whether a row advertises a discount."""
    return coalesce(col("prev_price") > col("price"), lit(False))


def classify_discounts(observations: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Classify each day's advertised discount against the product's prices in the lookback window.

    The ``verdict`` is 'no_history' if there are no prior prices, 'inflated' if the strikethrough price
    exceeds all of them, 'not_lowest' if the product has been cheaper, and otherwise 'genuine'.
    """
    prior_window = lookback_window(lookback_days, 1)
    price = col("price")
    claimed_price = col("prev_price")
    offers = daily_offers(observations)
    with_prior_range = offers.withColumns(
        {
            "prior_low": F.min(price).over(prior_window),
            "prior_high": F.max(price).over(prior_window),
        }
    )
    verdict = (
        when(isnull("prior_low"), "no_history")
        .when(claimed_price > col("prior_high"), "inflated")
        .when(price > col("prior_low"), "not_lowest")
        .otherwise("genuine")
    )
    claimed_pct = 100.0 * (claimed_price - price) / claimed_price
    return with_prior_range.filter(is_promoted()).select(
        *offers.columns,
        claimed_pct.alias("claimed_pct"),
        "prior_low",
        "prior_high",
        verdict.alias("verdict"),
    )


def promotion_periods(observations: DataFrame) -> DataFrame:
    """Return each promotion period with its lowest price and the regular prices just before and after.

    Shops often raise the regular price after a promotion. Days without an observation don't end a period.
    """
    offers = daily_offers(observations).withColumns(
        {
            "period": count_if(~is_promoted()).over(daily_window()),
            "previous_price": lag("price").over(daily_window()),
            "next_price": lead("price").over(daily_window()),
        }
    )
    periods = offers.filter(is_promoted()).groupBy("url", "period")
    return periods.agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        count("*").alias("days_seen"),
        min_by("previous_price", "day").alias("price_before"),
        F.min("price").alias("lowest_price"),
        max_by("next_price", "day").alias("price_after"),
    ).drop("period")


def discount_audit(
    spark: SparkSession, data_dir: str, lookback_days: int = 30
) -> DataFrame:
    """Check the marketplace's advertised discounts against earlier prices; see :func:`classify_discounts`."""
    return classify_discounts(read_prices(spark, data_dir), lookback_days)


def promotion_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the marketplace's promotions with the prices before and after; see :func:`promotion_periods`."""
    return promotion_periods(read_prices(spark, data_dir))
