"""Run data quality tests on a candidate mart built from uncleaned data, to see which rules it violates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim

from shelftrail.functions.text import product_url
from shelftrail.operators.data_tests import assert_tests_passed, run_rules
from shelftrail.plans.marts.dimensions import (
    brand_dimension,
    calendar_dimension,
    category_dimension,
)
from shelftrail.plans.marts.facts import (
    filter_latest_day,
    normalise_observations,
    with_keys,
)
from shelftrail.plans.marts.store import RULES
from shelftrail.session import checkpoint
from shelftrail.shops import MARKET, Shop
from shelftrail.sources.tables import read_prices


def candidate_tables(observations: DataFrame, shop: Shop) -> dict[str, DataFrame]:
    """Build mart tables with one fact row per observation and dimensions from the latest day, including nulls."""
    unfiltered = observations.withColumns(
        {
            "url": product_url("item_url"),
            "brand": trim("brand"),
            "category": trim(shop.category_path),
        }
    )
    snapshot = normalise_observations(filter_latest_day(observations), shop)
    return {
        "fact": with_keys(unfiltered, "day"),
        "dim_brands": brand_dimension(snapshot),
        "dim_categories": category_dimension(snapshot),
        "dim_dates": calendar_dimension(observations.sparkSession),
    }


def mart_test_report(
    spark: SparkSession, data_dir: str, must_pass: bool = False
) -> DataFrame:
    """Run the mart's not-null, unique and relationship tests on the uncleaned marketplace rows.

    Every test is run and reported. With ``must_pass``, any failure raises ``DataTestsFailed``.
    """
    report = run_rules(candidate_tables(read_prices(spark, data_dir), MARKET), RULES)
    if must_pass:
        report = checkpoint(report)
        assert_tests_passed(report)
    return report
