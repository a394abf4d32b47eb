"""Sketch-based approximations of aggregates that would shuffle the whole table if computed exactly."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    trim,
    trunc,
)

from shelftrail.functions.text import product_url, top_category
from shelftrail.plans.observations import dated_observations, product_observations
from shelftrail.session import resolve_output_dir
from shelftrail.sources.parquet import overwrite_and_read
from shelftrail.sources.tables import read_all_prices, read_prices

# 2**14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 2000

# With this many counters, frequencies are overestimated by less than 0.05% of all rows and never underestimated.
FREQUENCY_COUNTERS = 6000
_MERGE_GROUPS = 512


def daily_product_sketches(observations: DataFrame) -> DataFrame:
    """Return the exact ``row_count`` and a HyperLogLog ``sketch`` of product URLs per ``source`` and day."""
    # The sketch ignores empty strings, so prefix every URL with a character.
    sketch = hll_sketch_agg(concat(lit("/"), "url"), SKETCH_BITS)
    return (
        product_observations(observations)
        .groupBy("source", "day")
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )


def products_per_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate the distinct product count per source by day, by month and overall ('all')."""
    periods = explode(
        array(col("day").cast("string"), date_format("day", "yyyy-MM"), lit("all"))
    )
    return (
        daily_sketches.withColumn("period", periods)
        .groupBy("source", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("urls"),
        )
    )


def price_quantiles(observations: DataFrame) -> DataFrame:
    """Estimate quantiles of positive prices per top category and month, with rank error ``1 / QUANTILE_ACCURACY``."""
    positive_prices = dated_observations(observations).filter(col("price") > 0)
    monthly_stats = positive_prices.groupBy(
        top_category("category").alias("top_category"),
        trunc("day", "month").alias("month"),
    ).agg(
        count("*").alias("row_count"),
        percentile_approx("price", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    estimates = {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
    return monthly_stats.withColumns(estimates).drop("estimates")


def frequent_values(df: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Find each string column's heavy hitters: non-null values in at least ``min_percent`` of the rows.

    Uses a single pass with a fixed number of counters per column and has no false negatives. Partial
    sketches are merged in two stages, so that no single task has to merge them all.
    """
    num_counters = lit(FREQUENCY_COUNTERS)
    sketches = [
        call_function("approx_top_k_accumulate", name, num_counters).alias(name)
        for name in df.columns
    ]
    merged_sketch = call_function("approx_top_k_combine", "sketch", num_counters)
    top_k = call_function(
        "approx_top_k_estimate", merged_sketch, lit(math.ceil(200 / min_percent))
    )
    return (
        df.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(count("*").alias("row_count"), *sketches)
        .unpivot("row_count", df.columns, "column_name", "sketch")
        .groupBy("column_name")
        .agg(top_k.alias("commonest"), F.sum("row_count").alias("total_rows"))
        .select(
            "column_name", inline("commonest").alias("value", "estimate"), "total_rows"
        )
        .filter(
            isnotnull("value")
            & (100 * col("estimate") >= min_percent * col("total_rows"))
        )
    )


def approx_distinct_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each shop's distinct product count per day, month and overall from stored daily sketches."""
    daily_sketches = daily_product_sketches(read_all_prices(spark, data_dir))
    return products_per_period(
        overwrite_and_read(
            daily_sketches, f"{resolve_output_dir(spark, output_dir)}/daily_products"
        )
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the marketplace's price distribution per top category and month; see :func:`price_quantiles`."""
    return price_quantiles(read_prices(spark, data_dir))


def approx_frequent_values(
    spark: SparkSession, data_dir: str, min_percent: float = 1.0
) -> DataFrame:
    """Find heavy hitters, such as sponsored links, among marketplace URLs, SKUs, brands and categories."""
    trimmed_columns = [trim(name).alias(name) for name in ("sku", "brand", "category")]
    normalized = read_prices(spark, data_dir).select(
        product_url("item_url").alias("item_url"), *trimmed_columns
    )
    return frequent_values(normalized, min_percent)
