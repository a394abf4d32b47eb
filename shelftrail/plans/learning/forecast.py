"""Forecast each product's price for the coming week.

Shelf prices rarely change, so the goal is to detect when the last price is a poor predictor, such as
after an extraction error or near the end of a promotion. A few simple candidate estimates are backtested
on all past weeks, and the one with the lowest error is selected for each feature combination.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_add,
    date_sub,
    datediff,
    element_at,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shelftrail.operators.medians import array_median
from shelftrail.plans.observations import daily_offers
from shelftrail.plans.pricing.promotions import is_promoted
from shelftrail.session import checkpoint, resolve_output_dir
from shelftrail.sources.parquet import overwrite_and_read, write_parquet
from shelftrail.sources.tables import read_prices

HORIZON_DAYS = 7

# Forecast only products with enough daily prices and a sufficiently recent observation.
MIN_HISTORY = 10
MAX_STALENESS_DAYS = 14

# Minimum backtest examples required to trust the best candidate for a feature combination.
_MIN_EXAMPLES = 30

_OLD_PROMOTION_DAYS = 21
_OUTLIER_FACTOR = 2

# The last price, the median of the last three, and the median of the last three non-promotional prices.
_CANDIDATE_COLUMNS = ["last_price", "steady_price", "shelf_price"]
_FEATURE_COLUMNS = ["is_confirmed", "is_far_off", "promotion_age"]


def price_histories(observations: DataFrame) -> DataFrame:
    """Return one row per product with its daily offers as parallel arrays, newest first."""
    offer = struct(
        "day",
        "price",
        is_promoted().alias("promoted"),
        when(~is_promoted(), col("price")).alias("shelf_price"),
    )
    sorted_offers = sort_array(collect_list(offer), asc=False)
    products = (
        daily_offers(observations)
        .repartition("url")
        .groupBy("url")
        .agg(sorted_offers.alias("offers"))
    )
    return products.select(
        "url",
        col("offers.day").alias("days"),
        col("offers.price").alias("prices"),
        col("offers.promoted").alias("promoted"),
        col("offers.shelf_price").alias("shelf_prices"),
    )


def _build_examples(histories: DataFrame, week_start: Column) -> DataFrame:
    """Build features and candidate estimates for each product and day of the week starting at ``week_start``.

    To avoid data leakage, everything except ``actual`` is computed from days before that week.
    """
    weeks = histories.withColumn("start", week_start)
    weeks = weeks.withColumn(
        "unknown", size(F.filter("days", lambda day: day >= col("start")))
    )

    def slice_history(column: str) -> Column:
        return F.slice(column, col("unknown") + 1, size(column))

    def compute_recent_median(prices: Column) -> Column:
        return array_median(F.slice(prices, 1, 3))

    promoted_days = (
        array_position(
            concat(slice_history("promoted"), array(lit(False))), False
        ).cast("int")
        - 1
    )
    snapshots = weeks.withColumns(
        {
            "last_price": get("prices", "unknown"),
            "steady_price": compute_recent_median(slice_history("prices")),
            "shelf_price": compute_recent_median(
                array_compact(slice_history("shelf_prices"))
            ),
            "promoted_since": get(slice_history("days"), promoted_days - 1),
        }
    )

    staleness_days = datediff("start", get("days", "unknown"))
    is_eligible = (size("days") - col("unknown") >= MIN_HISTORY) & (
        staleness_days <= MAX_STALENESS_DAYS
    )
    day_offsets = when(is_eligible, sequence(lit(0), lit(HORIZON_DAYS - 1)))
    daily_df = snapshots.withColumn("offset", explode(day_offsets)).withColumn(
        "day", date_add("start", "offset")
    )
    promotion_age = least(datediff("day", "promoted_since"), lit(_OLD_PROMOTION_DAYS))
    is_inlier = (col("last_price") / col("steady_price")).between(
        1 / _OUTLIER_FACTOR, _OUTLIER_FACTOR
    )
    return daily_df.withColumns(
        {
            "shelf_price": coalesce("shelf_price", "steady_price"),
            "is_confirmed": col("last_price").eqNullSafe(col("steady_price")),
            "is_far_off": ~is_inlier.eqNullSafe(True),
            "promotion_age": when(isnotnull("promoted_since"), promotion_age).otherwise(
                0
            ),
            "actual": get("prices", array_position("days", col("day")).cast("int") - 1),
        }
    )


def _log_error(prediction_column: str) -> Column:
    return F.abs(log(col(prediction_column) / col("actual")))


def forecast_week(histories: DataFrame, week_start: datetime.date | None) -> DataFrame:
    """Forecast prices for the seven days starting at ``week_start``, training only on earlier days.

    ``actual`` is the observed price, or null if the history has none for that day.
    """
    start = lit(week_start).cast("date")
    num_weeks = greatest(
        floor(datediff(start, array_min("days")) / HORIZON_DAYS).cast("int"), lit(1)
    )
    backtest_starts = transform(
        sequence(lit(1), num_weeks), lambda lag: date_sub(start, HORIZON_DAYS * lag)
    )
    errors = array(
        *(F.round(F.sum(_log_error(name)), 6) for name in _CANDIDATE_COLUMNS)
    )
    best_candidates = (
        _build_examples(histories, explode(backtest_starts))
        .groupBy(_FEATURE_COLUMNS)
        .agg(
            array_position(errors, array_min(errors)).alias("choice"),
            count("actual").alias("examples"),
        )
        .filter(col("examples") >= _MIN_EXAMPLES)
    )
    forecast = element_at(
        array(*_CANDIDATE_COLUMNS), coalesce("choice", lit(1)).cast("int")
    ).cast("double")
    # Safe to broadcast: two boolean flags and 22 promotion ages give at most 88 rows.
    examples = _build_examples(histories, start).join(
        broadcast(best_candidates), _FEATURE_COLUMNS, "left"
    )
    return examples.select(
        "url", "day", "last_price", "actual", forecast.alias("forecast")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute log error of the forecast and of the naive last-price baseline."""
    return forecasts.agg(
        count("actual").alias("actuals"),
        avg(_log_error("forecast")).alias("forecast_error"),
        avg(_log_error("last_price")).alias("last_price_error"),
    )


def forecast_product_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the last week of marketplace prices as a holdout; write ``forecasts`` and ``forecast_errors``."""
    output_path = resolve_output_dir(spark, output_dir)
    histories = checkpoint(price_histories(read_prices(spark, data_dir)))
    week_start = histories.agg(
        date_sub(F.max(get("days", 0)), HORIZON_DAYS - 1)
    ).first()[0]
    forecasts = overwrite_and_read(
        forecast_week(histories, week_start), f"{output_path}/forecasts"
    )
    write_parquet(forecast_errors(forecasts), f"{output_path}/forecast_errors")
    return forecasts
