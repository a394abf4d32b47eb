"""Price aggregations by category and brand. All medians use the lower middle value."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    explode,
    get,
    grouping_id,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    sequence,
    size,
    trim,
    trunc,
    try_divide,
    weekday,
    when,
)

from shelftrail.functions.text import category_pieces, top_category
from shelftrail.operators.days import within_days
from shelftrail.operators.dedup import latest_per_key, latest_state_per_key
from shelftrail.operators.medians import median_by_key, small_group_median
from shelftrail.plans.marts.dimensions import CALENDAR_END, CALENDAR_START
from shelftrail.plans.observations import (
    daily_window,
    current_top_categories,
    daily_prices,
    daily_prices_with_category,
    priced_observations,
)
from shelftrail.session import checkpoint, resolve_output_dir
from shelftrail.sources.parquet import overwrite_and_read
from shelftrail.sources.tables import read_prices

EVENT_DAY = datetime.date(2024, 10, 1)


def price_movers(
    observations: DataFrame,
    event_day: datetime.date,
    span_days: int = 30,
    top: int = 10,
) -> DataFrame:
    """Rank the products with the largest price increases ('up') and decreases ('down') per top category.

    A product's ``ratio`` is its median daily price over the ``span_days`` starting on ``event_day``,
    divided by its median over the preceding ``span_days``. Ties are broken by URL.
    """
    span = datetime.timedelta(span_days)
    in_range = observations.filter(
        within_days(
            "created_at", event_day - span, event_day + span - datetime.timedelta(1)
        )
    )
    is_post_event = col("day") >= event_day
    medians = (
        daily_prices(in_range)
        .groupBy("url")
        .agg(
            small_group_median(when(~is_post_event, col("price"))).alias(
                "price_before"
            ),
            small_group_median(when(is_post_event, col("price"))).alias("price_after"),
        )
    )

    ratio = col("price_after") / col("price_before")
    direction = when(ratio > 1, "up").otherwise("down")
    changes = medians.filter(ratio != 1).withColumns(
        {"ratio": ratio, "direction": direction}
    )
    sort_key = when(ratio > 1, -ratio).otherwise(ratio)
    rank = row_number().over(
        Window.partitionBy("top_category", "direction").orderBy(sort_key, "url")
    )
    return (
        changes.join(current_top_categories(observations), "url")
        .withColumn("rank", rank)
        .filter(col("rank") <= top)
        .select(
            "top_category",
            "direction",
            "rank",
            "url",
            "price_before",
            "price_after",
            "ratio",
        )
    )


def change_frequency(observations: DataFrame) -> DataFrame:
    """Compute how often prices change between consecutive observed days (``steps``), per top category and month.

    Inflation affects the frequency of price increases before it affects their size.
    """
    change = col("price") - lag("price").over(daily_window())
    deltas = (
        daily_prices_with_category(observations)
        .withColumn("change", change)
        .filter(isnotnull("change"))
    )
    counts = deltas.groupBy("top_category", trunc("day", "month").alias("month")).agg(
        count("*").alias("steps"),
        count_if(col("change") > 0).alias("rises"),
        count_if(col("change") < 0).alias("falls"),
    )
    return counts.withColumn(
        "change_share", (col("rises") + col("falls")) / col("steps")
    )


def category_tree(observations: DataFrame) -> DataFrame:
    """Aggregate current prices for every node of the category tree, at any depth.

    Each product's latest observation counts once in every node along its path. ``direct_urls`` counts
    the products assigned to the node itself and ``children`` counts its immediate child nodes.
    """
    latest = latest_state_per_key(
        priced_observations(observations), ["url"], ["price", "category"]
    )
    price_counts = checkpoint(
        latest.groupBy(category_pieces("category").alias("pieces"), "price").count()
    )
    depths = explode(sequence(lit(1), size("pieces")))
    exploded = price_counts.filter(size("pieces") > 0).withColumn("depth", depths)
    nodes = exploded.withColumns(
        {
            "node": array_join(F.slice("pieces", 1, col("depth")), "/"),
            "child": get("pieces", col("depth")),
        }
    )
    node_stats = nodes.groupBy("node", "depth").agg(
        F.sum("count").alias("urls"),
        F.sum(when(isnull("child"), col("count")).otherwise(0)).alias("direct_urls"),
        count_distinct("child").alias("children"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    medians = median_by_key(nodes, ["node"], "price", weight="count").withColumnRenamed(
        "median", "median_price"
    )
    return node_stats.join(medians, "node").select(
        "node",
        "depth",
        "urls",
        "direct_urls",
        "children",
        "min_price",
        "median_price",
        "max_price",
    )


def monthly_brand_rollup(
    observations: DataFrame, calendar_end: datetime.date = CALENDAR_END
) -> DataFrame:
    """Roll up daily prices within the calendar's date range by month, top category and brand.

    ``level`` is the number of columns a row is grouped by, from 3 down to 0 for the grand total.
    Rolled-up columns are set to 'ALL'.
    """
    group_cols = ["month", "top_category", "brand"]
    priced = priced_observations(observations).filter(
        within_days("created_at", CALENDAR_START, calendar_end)
    )
    dimension_cols = {
        "top_category": top_category("category"),
        "brand": coalesce(trim("brand"), lit("")),
    }
    daily = latest_per_key(
        priced.withColumns(dimension_cols),
        ["url", "day"],
        ["price", "top_category", "brand"],
    )

    # Pre-aggregate by product and month, because the rollup duplicates its input once per level.
    weekend_price = when(weekday("day") >= 5, col("price"))
    product_stats = daily.groupBy(
        "url", trunc("day", "month").alias("month"), "top_category", "brand"
    ).agg(
        count("*").alias("days"),
        F.sum("price").alias("total"),
        count(weekend_price).alias("weekend_days"),
        F.sum(weekend_price).alias("weekend_total"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )
    rollup = product_stats.withColumn("month", date_format("month", "yyyy-MM")).rollup(
        *group_cols
    )
    totals = rollup.agg(
        (len(group_cols) - bit_count(grouping_id())).alias("level"),
        F.sum("days").alias("product_days"),
        count_distinct("url").alias("urls"),
        (F.sum("total") / F.sum("days")).alias("avg_price"),
        try_divide(F.sum("weekend_total"), F.sum("weekend_days")).alias(
            "weekend_avg_price"
        ),
        F.min("low").alias("min_price"),
        F.max("high").alias("max_price"),
    )
    return (
        totals.filter("urls > 0")
        .fillna("ALL", group_cols)
        .select("level", *totals.drop("level").columns)
    )


def top_price_movers(
    spark: SparkSession,
    data_dir: str,
    event_day: datetime.date = EVENT_DAY,
    span_days: int = 30,
    top: int = 10,
) -> DataFrame:
    """Rank the marketplace products with the largest price changes around a date; see :func:`price_movers`."""
    return price_movers(read_prices(spark, data_dir), event_day, span_days, top)


def price_change_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often marketplace prices change, per top category and month; see :func:`change_frequency`."""
    return change_frequency(read_prices(spark, data_dir))


def category_tree_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise current prices at every node of the marketplace's category tree; see :func:`category_tree`."""
    return category_tree(read_prices(spark, data_dir))


def brand_month_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar_end: datetime.date = CALENDAR_END,
) -> DataFrame:
    """Write marketplace prices by month, top category and brand for dashboards; see :func:`monthly_brand_rollup`."""
    dashboard = monthly_brand_rollup(read_prices(spark, data_dir), calendar_end)
    return overwrite_and_read(
        dashboard, f"{resolve_output_dir(spark, output_dir)}/brand_months"
    )
