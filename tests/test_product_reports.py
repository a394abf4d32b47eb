"""Tests for product-level reports against hand-computed expected rows."""

import json
from decimal import Decimal

from shelftrail.functions.times import DEFAULT_TIMESTAMP
from shelftrail.plans.assortment.packs import unit_price_ranking
from shelftrail.plans.marts import unified
from shelftrail.plans.staging.feed_reports import feed_current_prices
from tests.support import assert_rows_equal, parse_timestamp, parse_date, write_tables


def make_observation(url, created_at, price, **overrides):
    return {
        "item_url": url,
        "created_at": parse_timestamp(created_at),
        "price": price,
        "brand": "X",
        "category": "c",
        **overrides,
    }


def test_price_ranges_exclude_non_positive_prices_and_default_timestamps(
    spark, tmp_path
):
    prices = {
        DEFAULT_TIMESTAMP: 1,
        "2024-11-01 09:00": 20,
        "2024-11-01 10:00": -5,
        "2024-11-02": 30,
        "2024-11-03": 0,
    }
    data_dir = write_tables(
        tmp_path,
        market_prices=[make_observation("a", *entry) for entry in prices.items()],
    )
    tables_before = spark.catalog.listTables()
    assert_rows_equal(
        unified.product_price_ranges(spark, data_dir).drop("url_hash"),
        [("market", 2, 20, 30, 30)],
    )
    assert spark.catalog.listTables() == tables_before


def test_dim_products_includes_products_with_only_default_timestamps(spark, tmp_path):
    observations = [
        make_observation("a", DEFAULT_TIMESTAMP, 1),
        make_observation("b", DEFAULT_TIMESTAMP, 1),
        make_observation("b", "2024-11-02", 1),
    ]
    data_dir = write_tables(tmp_path, market_prices=observations)
    products_df = unified.dim_products_build(spark, data_dir)
    assert_rows_equal(
        products_df.select("url", "first_seen", "observations"),
        [("a", None, 1), ("b", parse_timestamp("2024-11-02"), 2)],
    )
    assert (
        unified.unified_fact_prices(spark, data_dir)
        .join(products_df, "url_hash", "anti")
        .isEmpty()
    )


def test_calendar_end_date_defaults_to_latest_observation_date(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, market_prices=[make_observation("a", "2025-03-04 23:59", 1)]
    )
    for end_date, expected in (
        (None, (parse_date("2025-03-04"), 1)),
        ("2024-01-31", (parse_date("2024-01-31"), 0)),
    ):
        activity_df = unified.calendar_activity(spark, data_dir, end_date)
        assert_rows_equal(
            activity_df.selectExpr("max(date_value)", "sum(observations)"), [expected]
        )


def test_feed_current_prices_preserve_decimal_places(spark, tmp_path):
    prices = {"a": "12.99", "b": 0.99}
    records = [
        {"item_url": url, "created_at": "2024-11-24 12:00:00", "price": price}
        for url, price in prices.items()
    ]
    data_dir = write_tables(
        tmp_path,
        feed_files=[
            (
                "market/20241124-001.json",
                parse_timestamp("2024-11-24"),
                json.dumps(records),
            )
        ],
    )
    assert_rows_equal(
        feed_current_prices(spark, data_dir).select("price"),
        [(Decimal("12.99"),), (Decimal("0.99"),)],
    )


def test_unit_price_ranking_excludes_unavailable_products(spark, tmp_path):
    observations = [
        make_observation(
            "gone", "2024-10-01", 1, item_size="1kg", stock_status="inStock"
        ),
        make_observation(
            "sold out", "2024-11-29", 2, item_size="1kg", stock_status="inStock"
        ),
        make_observation(
            "sold out", "2024-11-30", None, item_size="1kg", stock_status="outOfStock"
        ),
        make_observation(
            "there", "2024-11-20", 3, item_size="500g", stock_status="lowStock"
        ),
    ]
    ranking_df = unit_price_ranking(
        spark, write_tables(tmp_path, grocer_prices=observations)
    )
    assert_rows_equal(
        ranking_df,
        [("c", "g", 1, "there", 3, 500.0, 6.0, parse_date("2024-11-20"), "lowStock")],
    )
