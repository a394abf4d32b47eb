"""Shared preprocessing for price analyses.

An observation is one crawled product record, a row of a shop's warehouse table. Some products are
crawled many times a day and others rarely, and loads introduce duplicates. Analyses therefore first
deduplicate the observations to one row per product and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    last,
    row_number,
    shiftright,
    struct,
    to_date,
    trunc,
    unix_date,
)

from shelftrail.functions.text import product_url, top_category
from shelftrail.functions.times import timestamp_ntz_literal
from shelftrail.operators.dedup import latest_per_key, latest_state_per_key

# Earlier values are placeholders for timestamps that could not be parsed.
HISTORY_START = "2020-01-01"


def dated_observations(observations: DataFrame) -> DataFrame:
    """Filter to observations with a valid timestamp, and add ``day`` and the normalised product ``url``."""
    valid = observations.filter(
        col("created_at") >= timestamp_ntz_literal(HISTORY_START)
    )
    return valid.withColumns(
        {"day": to_date("created_at"), "url": product_url("item_url")}
    )


def product_observations(observations: DataFrame) -> DataFrame:
    """Return the :func:`dated_observations` with a non-null product URL."""
    return dated_observations(observations).filter(col("item_url").isNotNull())


def priced_observations(observations: DataFrame) -> DataFrame:
    """Return the :func:`product_observations` with a positive price."""
    return product_observations(observations).filter(col("price") > 0)


def daily_prices(observations: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest positive price per product and day, breaking timestamp ties by lowest price.

    A product has at most one output row per day regardless of crawl frequency, so per-product windows
    are bounded by the number of days. ``extra_keys`` are additional columns of the product key.
    """
    grain = [*extra_keys, "url", "day"]
    return latest_per_key(priced_observations(observations), grain, ["price"]).select(
        *grain, "price"
    )


def daily_prices_with_category(observations: DataFrame) -> DataFrame:
    """Compute :func:`daily_prices` with :func:`current_top_categories` in a single scan, partitioned by product."""
    newest_first = timestamp_ntz_literal(HISTORY_START) - col("created_at")

    def latest(value: Column) -> Column:
        return F.min(struct(newest_first, value.alias("value")))["value"]

    daily = priced_observations(observations).groupBy("url", "day")
    daily = daily.agg(
        latest(col("price")).alias("price"),
        latest(top_category("category")).alias("top_category"),
    )
    unbounded_window = daily_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return daily.withColumn("top_category", last("top_category").over(unbounded_window))


def daily_offers(observations: DataFrame) -> DataFrame:
    """Return :func:`daily_prices` with the highest strikethrough price (``prev_price``) listed for each price."""
    latest = latest_per_key(
        priced_observations(observations),
        ["url", "day"],
        ["price", desc_nulls_last("prev_price")],
    )
    return latest.select("url", "day", "price", "prev_price")


def daily_window() -> WindowSpec:
    """Return a window partitioned by product and ordered by day."""
    return Window.partitionBy("url").orderBy("day")


def lookback_window(max_days: int, min_days: int) -> WindowSpec:
    """Return a per-product range window from ``max_days`` to ``min_days`` calendar days before the current row."""
    return (
        Window.partitionBy("url")
        .orderBy(unix_date("day"))
        .rangeBetween(-max_days, -min_days)
    )


def period_prices(daily: DataFrame, period: str, *extra_keys: str) -> DataFrame:
    """Return the row with the lower median of each product's ``daily`` prices per 'week' or 'month'.

    ``day`` is replaced by the period's start date, in a column named after ``period``. Input that is
    already partitioned by product keeps its partitioning and is not shuffled.
    """
    product_keys = [*extra_keys, "url"]
    with_period = daily.withColumn(period, trunc("day", period))
    price_window = Window.partitionBy(*product_keys, period).orderBy("price")
    day_count = count("*").over(
        price_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_median = row_number().over(price_window) == shiftright(day_count + 1, 1)
    return (
        with_period.withColumn("is_middle", is_median)
        .filter("is_middle")
        .drop("is_middle", "day")
    )


def current_top_categories(observations: DataFrame) -> DataFrame:
    """Return the ``top_category`` of each product's latest priced observation."""
    categorised = priced_observations(observations).withColumn(
        "top_category", top_category("category")
    )
    return latest_state_per_key(categorised, ["url"], ["top_category"])
