"""Price indexes that control for changes in the product assortment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    isnotnull,
    isnull,
    lag,
    lit,
    log,
    trim,
    when,
)

from shelftrail.operators.days import fill_gaps
from shelftrail.operators.fixed_effects import period_effects
from shelftrail.operators.medians import median_by_key
from shelftrail.plans.observations import (
    daily_prices,
    daily_prices_with_category,
    period_prices,
)
from shelftrail.shops import GROCER
from shelftrail.sources.tables import read_all_prices, read_prices

IN_STOCK = ("inStock", "lowStock")


def chained_index(observations: DataFrame) -> DataFrame:
    """Compute a monthly chained Jevons price index per top category, starting at 100.

    A month's ``link`` is the geometric mean of the price ratios of the ``matched`` products, those
    also priced in the previous month. A month with no matches has a null link and leaves the index unchanged.
    """
    month_window = Window.partitionBy("url").orderBy("month")
    is_consecutive = lag("month").over(month_window) == add_months("month", -1)
    log_ratio = when(
        is_consecutive, log(col("price") / lag("price").over(month_window))
    )
    links = (
        period_prices(daily_prices_with_category(observations), "month")
        .withColumn("log_ratio", log_ratio)
        .groupBy("top_category", "month")
        .agg(
            count("*").alias("urls"),
            count("log_ratio").alias("matched"),
            avg("log_ratio").alias("log_link"),
        )
    )
    log_level = F.sum(coalesce("log_link", lit(0.0))).over(
        Window.partitionBy("top_category").orderBy("month")
    )
    return links.withColumns(
        {"link": exp("log_link"), "price_index": 100 * exp(log_level)}
    ).drop("log_link")


def basket_cost(observations: DataFrame) -> DataFrame:
    """Compute the daily basket cost as the sum of the median in-stock prices of all categories observed to date.

    A category with no price on a day is forward-filled and counted in ``carried``. Each category contributes
    only its price deltas, so the forward fill is a running sum over one row per calendar day.
    """
    in_stock = observations.filter(
        col("stock_status").isin(*IN_STOCK) & isnotnull("category")
    )
    prices = daily_prices(in_stock.withColumn("category", trim("category")), "category")
    medians = median_by_key(prices, ["category", "day"], "price")
    with_previous = medians.withColumn(
        "previous", lag("median").over(Window.partitionBy("category").orderBy("day"))
    )
    changes = with_previous.groupBy("day").agg(
        count("*").alias("priced"),
        count_if(isnull("previous")).alias("added"),
        F.sum(col("median") - coalesce("previous", lit(0))).alias("change"),
    )
    cumulative_window = Window.orderBy("day")
    return fill_gaps(changes, [], "day").select(
        "day",
        F.sum("added").over(cumulative_window).alias("categories"),
        (F.sum("added").over(cumulative_window) - col("priced")).alias("carried"),
        F.sum("change").over(cumulative_window).alias("basket_cost"),
    )


def weekly_price_level(observations: DataFrame) -> DataFrame:
    """Estimate a weekly time-product dummy price index per source, with the first week at 100.

    The log of each product's weekly median price is regressed on product and week fixed effects,
    so assortment changes don't bias the index. A week that is not connected to the first week
    through shared products, directly or transitively, has no index.
    """
    daily = daily_prices(observations, "source").repartition("source", "url")
    prices = period_prices(daily, "week", "source").withColumn(
        "log_price", log("price")
    )
    effects = period_effects(
        prices, group="source", unit="url", period="week", value="log_price"
    )
    return effects.select(
        "source",
        "week",
        col("units").alias("urls"),
        (100 * exp("effect")).alias("price_index"),
    )


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the marketplace's monthly inflation per top category; see :func:`chained_index`."""
    return chained_index(read_prices(spark, data_dir))


def basket_cost_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the daily cost of a household basket at the grocer; see :func:`basket_cost`."""
    return basket_cost(read_prices(spark, data_dir, GROCER))


def time_product_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shop's weekly price level jointly from all its products; see :func:`weekly_price_level`."""
    return weekly_price_level(read_all_prices(spark, data_dir))
