"""Incremental mart loads: the scheduled load of the latest day, and replays of past runs."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, when

from shelftrail.functions.times import timestamp_ntz_literal
from shelftrail.plans.marts.facts import (
    latest_prices,
    select_mart_rows,
    filter_with_dimension_keys,
)
from shelftrail.plans.marts.store import Mart
from shelftrail.session import checkpoint, map_concurrently, resolve_output_dir
from shelftrail.shops import GROCER, MARKET, WAREHOUSE_SHOPS, Shop
from shelftrail.sources.tables import read_prices, union_all

RunTimes = Sequence[str | None]

# Start times of the replayed runs; None means no cutoff, so the run sees everything loaded so far.
RUN_TIMES = ("2024-11-30 12:00:00", "2024-12-01 00:00:00", None)


def load_latest_day(
    mart: Mart,
    observations: DataFrame,
    shop: Shop,
    run_no: int | None = None,
    grain: str = "second",
) -> datetime.date | None:
    """Insert the latest day's new brands, categories and prices, and return that date, or None if there is no data.

    Earlier days are ignored, so the output of a warehouse's ``read_newest_day`` is sufficient input.
    Use :func:`shelftrail.plans.marts.backfill.backfill` to load past months.
    """
    for _, day, snapshot in snapshots_as_of(observations, shop, [None]):
        _load_snapshot(mart, snapshot, day, run_no, grain)
        return day
    return None


def _load_snapshot(
    mart: Mart, snapshot: DataFrame, day: datetime.date, run_no: int | None, grain: str
) -> None:
    mart.load_dimensions(snapshot, run_no)
    mart.load_facts(
        filter_with_dimension_keys(latest_prices(snapshot, grain)), day, day, run_no
    )


def snapshots_as_of(
    observations: DataFrame, shop: Shop, run_times: RunTimes
) -> Iterator[tuple[int, datetime.date, DataFrame]]:
    """Yield each non-empty run's number, the latest day loaded as of its start time, and that day's rows.

    Takes two scans regardless of the number of runs: one to find the days and one to checkpoint their rows.
    """

    def is_visible(run_time: str | None) -> Column:
        return (
            col("loaded_at") < timestamp_ntz_literal(run_time)
            if run_time
            else lit(True)
        )

    day = to_date("created_at")
    latest_days = observations.agg(
        *(F.max(when(is_visible(run_time), day)) for run_time in run_times)
    ).first()
    extra_cols = ["loaded_at"] if any(run_times) else []
    rows = checkpoint(
        select_mart_rows(observations.filter(day.isin(*latest_days)), shop, *extra_cols)
    )
    for run_no, (run_time, latest_day) in enumerate(
        zip(run_times, latest_days), start=1
    ):
        if latest_day:
            yield run_no, latest_day, rows.filter(
                is_visible(run_time) & (day == latest_day)
            )


def replay_mart(
    observations: DataFrame, shop: Shop, base_dir: str, run_times: RunTimes = RUN_TIMES
) -> Mart:
    """Build a mart in ``<base_dir>/<shop>`` by replaying the runs at ``run_times``, then record its test results."""
    mart = Mart(observations.sparkSession, f"{base_dir}/{shop.name}")
    for run_no, day, snapshot in snapshots_as_of(observations, shop, run_times):
        _load_snapshot(mart, snapshot, day, run_no, "second")
    mart.test()
    return mart


def market_mart_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: RunTimes = RUN_TIMES,
) -> DataFrame:
    """Build the marketplace's star schema incrementally and return its fact table."""
    mart = replay_mart(
        read_prices(spark, data_dir, MARKET),
        MARKET,
        resolve_output_dir(spark, output_dir),
        run_times,
    )
    return mart.fact.read().drop("day")


def grocer_mart_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: RunTimes = RUN_TIMES,
) -> DataFrame:
    """Build the grocer's star schema incrementally and return its fact table with brand and category path."""
    mart = replay_mart(
        read_prices(spark, data_dir, GROCER),
        GROCER,
        resolve_output_dir(spark, output_dir),
        run_times,
    )
    fact_cols = [
        "dateid_url_hash",
        "date_id",
        "url_hash",
        "price",
        "brand_hash",
        "category_hash",
    ]
    return mart.described_facts().select(*fact_cols, "brand", "category", "run_no")


def _replay_dimension(
    spark: SparkSession,
    data_dir: str,
    base_dir: str,
    run_times: RunTimes,
    load_fn: Callable[[Mart, DataFrame, int], None],
) -> dict[str, Mart]:
    """Call ``load_fn`` on every run's latest-day snapshot for each shop, and return the marts by shop name."""

    def replay_shop(shop: Shop) -> tuple[str, Mart]:
        mart = Mart(spark, f"{base_dir}/{shop.name}")
        for run_no, _, snapshot in snapshots_as_of(
            read_prices(spark, data_dir, shop), shop, run_times
        ):
            load_fn(mart, snapshot, run_no)
        return shop.name, mart

    return dict(map_concurrently(spark, replay_shop, WAREHOUSE_SHOPS))


def dim_brands_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: RunTimes = RUN_TIMES,
) -> DataFrame:
    """Load each shop's brand dimension incrementally and return their union."""
    marts = _replay_dimension(
        spark,
        data_dir,
        resolve_output_dir(spark, output_dir),
        run_times,
        Mart.load_brands,
    )
    return union_all(
        mart.brands.read().select(lit(name).alias("source"), "*")
        for name, mart in marts.items()
    )


def dim_categories_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: RunTimes = RUN_TIMES,
) -> DataFrame:
    """Load each shop's category dimension incrementally, with five levels per path, and return their union."""
    marts = _replay_dimension(
        spark,
        data_dir,
        resolve_output_dir(spark, output_dir),
        run_times,
        Mart.load_categories,
    )
    return union_all(
        mart.categories.read().select(lit(name).alias("source"), "*")
        for name, mart in marts.items()
    )
