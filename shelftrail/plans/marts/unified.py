"""Cross-shop fact tables, partitioned by date or bucketed by product."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, max_by, to_date

from shelftrail.plans.marts.dimensions import (
    CALENDAR_START,
    brand_dimension,
    calendar_dimension,
    category_dimension,
    product_dimension,
)
from shelftrail.plans.marts.facts import (
    TIE_BREAKERS,
    latest_prices,
    normalise_observations,
    filter_with_dimension_keys,
)
from shelftrail.plans.observations import priced_observations
from shelftrail.session import (
    checkpoint,
    resolve_output_dir,
    run_concurrently,
    get_shuffle_partitions,
)
from shelftrail.shops import WAREHOUSE_SHOPS
from shelftrail.sources.parquet import (
    save_bucketed_table,
    overwrite_and_read,
    write_parquet,
)
from shelftrail.sources.tables import read_all_prices, read_prices, union_all


def _read_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all(
        normalise_observations(read_prices(spark, data_dir, shop), shop).withColumn(
            "source", lit(shop.name)
        )
        for shop in WAREHOUSE_SHOPS
    )


def daily_facts(observations: DataFrame) -> DataFrame:
    """Deduplicate normalised observations from multiple shops to one price per ``source``, day and product."""
    latest = latest_prices(
        observations, "day", ties=(*TIE_BREAKERS, "stock_status"), within=["source"]
    )
    return filter_with_dimension_keys(latest).select(
        "source",
        "date_id",
        "url_hash",
        "price",
        "brand_hash",
        "category_hash",
        "stock_status",
    )


def write_unified_mart(observations: DataFrame, base_path: str) -> DataFrame:
    """Write :func:`daily_facts` partitioned by source and date, with shared brand and category dimensions.

    Brand and category hashes are the same in every shop, so shops can be compared. Returns the fact table.
    """
    complete_rows = observations.dropna(subset=["price", "brand", "category"])
    fact, *_ = run_concurrently(
        observations.sparkSession,
        lambda: overwrite_and_read(
            daily_facts(observations), f"{base_path}/fact", ["source", "date_id"]
        ),
        lambda: write_parquet(
            brand_dimension(complete_rows), f"{base_path}/dim_brands"
        ),
        lambda: write_parquet(
            category_dimension(complete_rows), f"{base_path}/dim_categories"
        ),
    )
    return fact


def unified_fact_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both shops' daily prices to one fact table with shared dimensions; see :func:`write_unified_mart`."""
    return write_unified_mart(
        _read_normalised(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def dim_products_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a product dimension for both shops that maps URL hashes to names; see :func:`product_dimension`."""
    products = product_dimension(_read_normalised(spark, data_dir))
    return overwrite_and_read(
        products, f"{resolve_output_dir(spark, output_dir)}/dim_products"
    )


def product_price_ranges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Save the daily facts as a catalog table bucketed by product, and return price statistics per product.

    The aggregation, like any join or grouping on ``url_hash``, runs without a shuffle. Only positive
    prices with a valid timestamp are included. The catalog entry is dropped unless ``table`` is given.
    """
    table_name = table or f"prices_by_product_{uuid.uuid4().hex}"
    bucketed_facts = save_bucketed_table(
        daily_facts(priced_observations(_read_normalised(spark, data_dir))),
        table_name,
        f"{resolve_output_dir(spark, output_dir)}/prices_by_product",
        key="url_hash",
        buckets=get_shuffle_partitions(spark),
        sort_by=["date_id"],
    )
    if not table:
        spark.sql(f"DROP TABLE {table_name}")
    return bucketed_facts.groupBy("source", "url_hash").agg(
        count("*").alias("days"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        max_by("price", "date_id").alias("last_price"),
    )


def calendar_activity(
    spark: SparkSession, data_dir: str, calendar_end: datetime.date | str | None = None
) -> DataFrame:
    """Return the calendar dimension with daily counts of observations and distinct shops.

    The calendar ends on ``calendar_end``, which defaults to the latest observed date.
    """
    observations = read_all_prices(spark, data_dir)
    per_shop = observations.groupBy(
        to_date("created_at").alias("date_value"), "source"
    ).count()
    per_day = per_shop.groupBy("date_value").agg(
        F.sum("count").alias("observations"), count("*").alias("shops")
    )
    per_day = checkpoint(per_day)
    end_date = (
        calendar_end or per_day.agg(F.max("date_value")).first()[0] or CALENDAR_START
    )
    calendar = calendar_dimension(
        spark, last=datetime.date.fromisoformat(str(end_date))
    )
    return (
        calendar.join(per_day, "date_value", "left")
        .fillna(0)
        .select(*calendar.columns, "observations", "shops")
    )
