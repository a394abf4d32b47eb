"""Test sketch estimates against exact results, and the weekly index against a direct least-squares fit."""

import numpy as np
import pytest

from shelftrail.plans.pricing import sketches, sql
from shelftrail.plans.pricing.indexes import time_product_price_index
from tests.support import (
    assert_rows_equal,
    parse_timestamp,
    parse_date,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    estimates_df = sketches.approx_distinct_products(spark, data_dir)
    for approx_row, exact_row in zip(
        collect_sorted_rows(estimates_df),
        collect_sorted_rows(run_sql(data_dir, sql.EXACT_PRODUCT_COUNTS)),
        strict=True,
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3] == pytest.approx(exact_row[3], rel=0.05)


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    estimates_df = sketches.approx_price_quantiles(spark, data_dir)
    for approx_row, exact_row in zip(
        collect_sorted_rows(estimates_df),
        collect_sorted_rows(run_sql(data_dir, sql.PRICES_PER_CATEGORY_MONTH)),
        strict=True,
    ):
        assert approx_row[:3] == exact_row[:3]
        prices = np.array(exact_row[3])
        for estimate, quantile in zip(
            approx_row[3:], sketches.QUANTILES.values(), strict=True
        ):
            assert estimate in prices
            assert (prices < estimate).sum() <= (quantile + 0.005) * len(prices) + 1
            assert (prices <= estimate).sum() >= (quantile - 0.005) * len(prices) - 1


def test_frequent_values_match_exact_counts(spark, data_dir):
    assert_rows_equal(
        sketches.approx_frequent_values(spark, data_dir),
        run_sql(data_dir, sql.FREQUENT_VALUES),
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN 'frequent' WHEN id % 250 = 1 THEN 'rare' ELSE string(id) END AS value"
    [(_, frequent_value, estimate, total)] = collect_sorted_rows(
        sketches.frequent_values(spark.range(200_000).selectExpr(value_expr))
    )
    assert (frequent_value, total) == ("frequent", 200_000)
    assert 2000 <= estimate <= 2100


def test_weekly_index_matches_least_squares_solution(spark, data_dir):
    expected = []
    for source, prices in (
        run_sql(data_dir, sql.WEEKLY_LOG_PRICES).to_pandas().groupby("source")
    ):
        (weeks, week_indices), (urls, url_indices) = (
            np.unique(prices[name], return_inverse=True) for name in ("week", "url")
        )
        design_matrix = np.hstack(
            [np.eye(len(weeks))[week_indices][:, 1:], np.eye(len(urls))[url_indices]]
        )
        effects = [0, *np.linalg.lstsq(design_matrix, prices["log_price"])[0]]
        for i, week_start in enumerate(weeks):
            expected.append(
                (
                    source,
                    parse_date(week_start),
                    int((week_indices == i).sum()),
                    float(100 * np.exp(effects[i])),
                )
            )
    assert_rows_equal(time_product_price_index(spark, data_dir), expected)


def test_weeks_disconnected_from_base_week_have_null_index(spark, tmp_path):
    observations = [
        ("a", "01", 100),
        ("a", "15", 110),
        ("b", "15", 10),
        ("b", "29", 20),
        ("c", "08", 5),
        ("c", "22", 6),
    ]
    prices = [
        {
            "item_url": url,
            "created_at": parse_timestamp(f"2024-01-{day}"),
            "price": price,
        }
        for url, day, price in observations
    ]
    index_df = time_product_price_index(
        spark, write_tables(tmp_path, market_prices=prices)
    ).select("week", "price_index")
    expected_levels = {"01": 100.0, "08": None, "15": 110.0, "22": None, "29": 220.0}
    assert_rows_equal(
        index_df,
        [
            (parse_date(f"2024-01-{day}"), level)
            for day, level in expected_levels.items()
        ],
    )
