"""Price history per product. All windows run over one row per product and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    trim,
)

from shelftrail.operators.dedup import latest_per_key
from shelftrail.plans.observations import (
    daily_window,
    daily_prices,
    lookback_window,
    priced_observations,
)
from shelftrail.session import resolve_output_dir
from shelftrail.sources.parquet import overwrite_and_read
from shelftrail.sources.tables import read_prices


def price_changes(observations: DataFrame) -> DataFrame:
    """Return the days on which a product's price differs from its previous daily price.

    ``days_held`` is how long the previous price was in effect, since the last change or the first observation.
    """
    with_previous = daily_prices(observations).withColumns(
        {
            "previous_day": lag("day").over(daily_window()),
            "previous_price": lag("price").over(daily_window()),
        }
    )
    change = col("price") - col("previous_price")
    new_prices = with_previous.filter(
        ~col("price").eqNullSafe(col("previous_price"))
    ).withColumns(
        {
            "change": change,
            "change_pct": 100.0 * change / col("previous_price"),
            "days_held": datediff("day", lag("day").over(daily_window())),
        }
    )
    return new_prices.dropna(subset="previous_day")


def validity_periods(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's price, brand and category.

    Each version spans ``valid_from`` (inclusive) to ``valid_to`` (exclusive); days without an observation
    don't close it. The latest version is open-ended and flagged ``is_current``.
    """
    tracked_cols = ["price", "brand", "category"]
    priced = priced_observations(observations).withColumns(
        {"brand": trim("brand"), "category": trim("category")}
    )
    unbounded_window = daily_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily = latest_per_key(priced, ["url", "day"], tracked_cols).withColumns(
        {
            "starts_period": ~struct(*tracked_cols).eqNullSafe(
                lag(struct(*tracked_cols)).over(daily_window())
            ),
            "day_no": row_number().over(daily_window()),
            "days": count("*").over(unbounded_window),
        }
    )
    valid_to = lead("day").over(daily_window())
    next_day_no = coalesce(lead("day_no").over(daily_window()), col("days") + 1)
    return daily.filter("starts_period").select(
        "url",
        col("day").alias("valid_from"),
        valid_to.alias("valid_to"),
        row_number().over(daily_window()).alias("version"),
        *tracked_cols,
        (next_day_no - col("day_no")).alias("days_seen"),
        valid_to.isNull().alias("is_current"),
    )


def price_grid(observations: DataFrame, carry_days: int = 7) -> DataFrame:
    """Forward-fill each product's daily prices, so that crawl gaps don't distort comparisons.

    A price is carried forward for up to ``carry_days``, but not beyond the latest priced day in the dataset.
    ``observed_on`` is the date of the original observation.
    """
    max_date = priced_observations(observations).agg(F.max("day")).scalar()
    intervals = daily_prices(observations).withColumn(
        "until", date_sub(lead("day").over(daily_window()), 1)
    )
    max_age = least(datediff(coalesce("until", max_date), "day"), lit(carry_days))
    day_offsets = explode(sequence(lit(0), "oldest_age"))
    filled = intervals.withColumn("oldest_age", max_age).withColumn(
        "age_days", day_offsets
    )
    return filled.select(
        "url",
        date_add("day", "age_days").alias("day"),
        "price",
        col("day").alias("observed_on"),
        "age_days",
    )


def rolling_stats(observations: DataFrame) -> DataFrame:
    """Return daily prices with their rolling mean over 7 calendar days and rolling minimum and maximum over 30.

    Days without a price are skipped, not filled. ``new_low`` flags a price below all others in the 30-day window.
    """
    window_7d = lookback_window(6, 0)
    prior_window = lookback_window(29, 1)
    daily = daily_prices(observations).withColumns(
        {
            "avg_7d": avg("price").over(window_7d),
            "low_before": F.min("price").over(prior_window),
            "high_before": F.max("price").over(prior_window),
            "days_before": count("*").over(prior_window),
        }
    )
    return daily.select(
        "url",
        "day",
        "price",
        "avg_7d",
        least("price", "low_before").alias("low_30d"),
        greatest("price", "high_before").alias("high_30d"),
        (col("days_before") + 1).alias("days_30d"),
        coalesce(col("price") < col("low_before"), lit(False)).alias("new_low"),
    )


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every marketplace price increase and decrease; see :func:`price_changes`."""
    return price_changes(read_prices(spark, data_dir))


def price_validity_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of marketplace products; see :func:`validity_periods`."""
    return overwrite_and_read(
        validity_periods(read_prices(spark, data_dir)),
        f"{resolve_output_dir(spark, output_dir)}/price_periods",
    )


def daily_price_grid(
    spark: SparkSession, data_dir: str, carry_days: int = 7
) -> DataFrame:
    """Forward-fill daily marketplace prices across crawl gaps; see :func:`price_grid`."""
    return price_grid(read_prices(spark, data_dir), carry_days)


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, minimum and maximum of daily marketplace prices; see :func:`rolling_stats`."""
    return rolling_stats(read_prices(spark, data_dir))
