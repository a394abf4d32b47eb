"""Tests for the models on holdout data and with insufficient training data."""

import datetime
import hashlib
import itertools

import numpy as np
import pytest

from shelftrail.plans.learning import sql
from shelftrail.plans.learning.forecast import forecast_product_prices
from shelftrail.plans.learning.matches import learn_product_matches
from shelftrail.plans.learning.products import (
    learn_category_from_name,
    learn_price_from_attributes,
)
from shelftrail.plans.learning.segments import SHARE_COLUMNS, price_behaviour_segments
from tests.messy import NAMES, generate_messy_tables
from tests.support import (
    assert_rows_equal,
    parse_timestamp,
    read_records,
    run_sql,
    write_tables,
)

JOBS = [
    learn_category_from_name,
    learn_price_from_attributes,
    learn_product_matches,
    forecast_product_prices,
    price_behaviour_segments,
]


@pytest.fixture(params=["sf0.01", "sf0.1"])
def usual_dir(request, data_root):
    return f"{data_root}/{request.param}"


def is_held_out(url):
    return hashlib.md5((url or "").strip(" ").lower().encode()).hexdigest() < "3"


def mean_absolute_log_error(predicted, actual):
    return np.abs(np.log(predicted / actual)).mean()


def test_category_classifier_beats_majority_class_baseline(spark, usual_dir):
    result = learn_category_from_name(spark, usual_dir).toArrow()
    assert_rows_equal(
        result.select(["url", "label"]), run_sql(usual_dir, sql.PRODUCTS_TO_CLASSIFY)
    )
    majority_label = run_sql(usual_dir, sql.MAJORITY_TRAINING_LABEL)[0][0].as_py()
    eval_pdf = result.to_pandas().dropna(subset="label")
    assert (eval_pdf.predicted != eval_pdf.label).mean() <= 0.5 * (
        eval_pdf.label != majority_label
    ).mean()


def test_price_model_beats_median_baseline(spark, usual_dir):
    result = learn_price_from_attributes(spark, usual_dir).toArrow()
    assert_rows_equal(
        result.select(["url", "price"]), run_sql(usual_dir, sql.PRODUCTS_TO_PRICE)
    )
    median = run_sql(usual_dir, sql.MEDIAN_TRAINING_PRICE)[0][0].as_py()
    prices = result["price"].to_numpy()
    assert mean_absolute_log_error(
        result["predicted_price"].to_numpy(), prices
    ) <= 0.7 * mean_absolute_log_error(median, prices)


def test_match_model_meets_holdout_auc_and_accuracy_thresholds(spark, usual_dir):
    result = learn_product_matches(spark, usual_dir).toArrow()
    assert_rows_equal(
        result.select(["pair_id", "is_match"]), run_sql(usual_dir, sql.PAIRS_TO_SCORE)
    )
    eval_pdf = result.drop_null().to_pandas()
    score_diffs = np.subtract.outer(
        eval_pdf.score[eval_pdf.is_match].to_numpy(),
        eval_pdf.score[~eval_pdf.is_match].to_numpy(),
    )
    assert (np.sign(score_diffs).mean() + 1) / 2 >= 0.85
    assert (eval_pdf.predicted == eval_pdf.is_match).mean() >= 0.8


def test_forecast_error_is_within_tolerance_of_last_price_baseline(
    spark, usual_dir, tmp_path
):
    result = forecast_product_prices(spark, usual_dir, str(tmp_path)).toArrow()
    assert_rows_equal(
        result.drop_columns("forecast"), run_sql(usual_dir, sql.DAYS_TO_FORECAST)
    )
    assert (result["forecast"].to_numpy() > 0).all()
    eval_pdf = result.drop_null().to_pandas()
    errors = float(mean_absolute_log_error(eval_pdf.forecast, eval_pdf.actual)), float(
        mean_absolute_log_error(eval_pdf.last_price, eval_pdf.actual)
    )
    assert errors[0] <= errors[1] * (1 if len(eval_pdf) >= 5000 else 1.5)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/forecast_errors"), [(len(eval_pdf), *errors)]
    )


def test_segments_are_compact_clusters(spark, usual_dir):
    result = price_behaviour_segments(spark, usual_dir).toArrow()
    assert_rows_equal(
        result.drop_columns("segment"), run_sql(usual_dir, sql.PRICE_BEHAVIOUR)
    )
    points = result.select(SHARE_COLUMNS).to_pandas().to_numpy()
    labels = result["segment"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    ("job", "table", "is_secret", "change", "outputs"),
    [
        pytest.param(
            learn_category_from_name,
            "market_prices",
            lambda row: is_held_out(row["item_url"]),
            {"category": "Leak"},
            ["url", "predicted"],
            id="categories",
        ),
        pytest.param(
            learn_price_from_attributes,
            "market_prices",
            lambda row: is_held_out(row["item_url"]) and (row["price"] or 0) > 0,
            {"price": 7},
            ["url", "round(predicted_price, 1)"],
            id="prices",
        ),
        pytest.param(
            learn_product_matches,
            "match_labels",
            lambda row: row["pair_id"] % 5 == 0,
            {"is_match": True},
            ["pair_id", "round(score, 6)"],
            id="matches",
        ),
        pytest.param(
            forecast_product_prices,
            "market_prices",
            lambda row: row["created_at"] >= parse_timestamp("2024-11-27")
            and (row["price"] or 0) > 0,
            {"price": 7},
            ["url", "day", "forecast"],
            id="forecast",
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_training(
    spark, sample_dir, tmp_path, job, table, is_secret, change, outputs
):
    altered_rows = [
        {**row, **change} if is_secret(row) else row
        for row in read_records(sample_dir, table)
    ]
    altered_dir = write_tables(tmp_path, **{table: altered_rows})
    assert_rows_equal(
        job(spark, altered_dir).selectExpr(outputs),
        job(spark, sample_dir).selectExpr(outputs),
    )


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_predictions(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("job", JOBS)
def test_messy_input_returns_predictions_without_nulls_or_nans(spark, tmp_path, job):
    tables = generate_messy_tables()
    prices = [
        {**row, "item_url": f"u{index % 20}"}
        for index, row in enumerate(tables["market_prices"])
    ]
    pairs = [
        (pair_id, *names, [None, True, False][pair_id % 3])
        for pair_id, names in enumerate(itertools.product(NAMES, repeat=2))
    ]
    predictions = (
        job(spark, write_tables(tmp_path, market_prices=prices, match_labels=pairs))
        .toArrow()
        .columns[-1]
    )
    assert len(predictions) > 0
    assert all(
        value is not None and value == value for value in predictions.to_pylist()
    )


@pytest.mark.parametrize(
    ("urls", "category", "price"), [("a", None, None), ("ab", "Food", 10.0)]
)
def test_models_handle_zero_or_one_training_product(
    spark, tmp_path, urls, category, price
):
    assert is_held_out("a") and not is_held_out("b")
    days = [
        parse_timestamp("2024-01-01") + datetime.timedelta(day) for day in range(12)
    ]
    listing = {"name": "", "category": "Food", "price": 10}
    prices = [
        {**listing, "item_url": url, "created_at": day} for url in urls for day in days
    ]
    pairs = [(5, None, "x", True), (6, "x", "x", price and True)]
    data_dir = write_tables(tmp_path, market_prices=prices, match_labels=pairs)
    assert_rows_equal(
        learn_category_from_name(spark, data_dir), [("a", "Food", category)]
    )
    assert_rows_equal(learn_price_from_attributes(spark, data_dir), [("a", 10, price)])
    assert_rows_equal(
        price_behaviour_segments(spark, data_dir),
        [(url, 0.0, 0.0, 0.0, 0) for url in urls],
    )
    assert_rows_equal(
        learn_product_matches(spark, data_dir).where("pair_id = 5").select("predicted"),
        [(bool(price),)],
    )


def test_rare_token_and_deep_category_level_each_affect_predicted_price(
    spark, tmp_path
):
    urls = [f"u{index}" for index in range(1500)]
    train_urls, holdout_urls = (
        [url for url in urls if is_held_out(url) == held_out]
        for held_out in (False, True)
    )
    baseline = ("rice", "a/b/c/d/e")
    rare_token = ("rice saffron", "a/b/c/d/e")
    deep_category = ("rice", "a/b/c/d/fine")
    listings = [
        (f"rice kind{index % 500}", baseline[1], (25, 400)[index % 2])
        for index in range(1000)
    ]
    listings += [(*rare_token, 1000), (*deep_category, 1000)]
    products = [
        *zip(train_urls, listings),
        *zip(holdout_urls, [(*baseline, 1), (*rare_token, 2), (*deep_category, 3)]),
    ]
    prices = [
        {
            "item_url": url,
            "name": name,
            "category": category,
            "price": price,
            "created_at": parse_timestamp("2024-11-01"),
        }
        for url, (name, category, price) in products
    ]
    predictions_df = learn_price_from_attributes(
        spark, write_tables(tmp_path, market_prices=prices)
    ).orderBy("price")
    baseline_price, *variant_prices = (
        row.predicted_price for row in predictions_df.collect()
    )
    assert len(variant_prices) == 2 and min(variant_prices) > 2 * baseline_price


def test_months_old_training_data_affects_forecast(spark, tmp_path):
    def generate_history(url, days, outlier_day):
        for day in days:
            timestamp = parse_timestamp("2024-01-01") + datetime.timedelta(day)
            yield {
                "item_url": url,
                "created_at": timestamp,
                "price": 900 if day == outlier_day else 100,
            }

    recent_rows = list(generate_history("recent", range(120, 147), outlier_day=139))
    old_rows = [
        row
        for index in range(5)
        for row in generate_history(f"old{index}", range(21), outlier_day=13)
    ]
    for name, prices, expected_forecast in (
        ("without", recent_rows, 900.0),
        ("with", recent_rows + old_rows, 100.0),
    ):
        forecasts_df = forecast_product_prices(
            spark, write_tables(tmp_path / name, market_prices=prices)
        )
        assert_rows_equal(forecasts_df.select("forecast"), 7 * [(expected_forecast,)])
