"""Tests for idempotent mart loads and recovery from interrupted runs."""

import pytest

from shelftrail.plans.marts import sql
from shelftrail.plans.marts.backfill import BackfillProgress, backfill
from shelftrail.plans.marts.catalog import mart_catalog_publish, publish_calendar
from shelftrail.plans.marts.end_to_end import feed_to_mart_run
from shelftrail.plans.marts.incremental import load_latest_day
from shelftrail.plans.marts.store import Mart
from shelftrail.plans.marts.upsert import DailyPriceTable
from shelftrail.shops import MARKET
from shelftrail.sources.tables import read_prices
from shelftrail.sources.warehouse import ParquetWarehouse
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    parse_timestamp,
    create_df,
    measured_work,
    parse_date,
    run_sql,
)

OBSERVATION_SCHEMA = "created_at timestamp_ntz, item_url string, price int, brand string, category string"


def test_loaded_facts_are_immutable_and_null_brands_do_not_block_loads(spark, tmp_path):
    mart = Mart(spark, str(tmp_path))
    morning = parse_timestamp("2024-11-30 09:00")
    first_batch = [
        (parse_timestamp("2024-11-29"), "old", 1, "Gone", "c"),
        (morning, "a", 10, "X", "c"),
        (morning, "b", 10, None, "c"),
    ]
    second_batch = [
        *first_batch,
        (morning, " A ", 5, "X", "c"),
        (morning, "c", 7, " Y ", "c"),
        (morning, "d", None, "Z", "c"),
    ]
    for run_no, batch in enumerate([first_batch, second_batch, second_batch], start=1):
        load_latest_day(
            mart, create_df(spark, OBSERVATION_SCHEMA, batch), MARKET, run_no
        )
    assert_rows_equal(
        mart.described_facts().select("price", "brand", "run_no"),
        [(10, "X", 1), (7, "Y", 2)],
    )
    assert_rows_equal(
        mart.brands.read().select("brand", "run_no"), [("X", 1), ("Y", 2), ("Z", 2)]
    )
    assert_rows_equal(mart.test().select("passed"), 17 * [(True,)])


def test_quality_checks_only_cover_facts_in_date_range(spark, tmp_path):
    mart = Mart(spark, str(tmp_path))
    days = [
        load_latest_day(
            mart,
            create_df(
                spark,
                OBSERVATION_SCHEMA,
                [(parse_timestamp(timestamp), "a", 1, "X", "c")],
            ),
            MARKET,
        )
        for timestamp in ("2019-12-31 23:59:59", "2020-01-01")
    ]
    assert mart.test((days[1], days[1])).filter("not passed").isEmpty()
    assert_rows_equal(
        mart.test().filter("not passed").select("column_name", "failures"), [("day", 1)]
    )


def test_backfill_resumes_after_partially_written_month(spark, messy_dir, tmp_path):
    october = parse_date("2024-10-01")

    class InterruptedMart(Mart):
        def load_facts(self, facts_df, start_date, end_date, run_no=None):
            super().load_facts(
                (
                    facts_df.filter("url_hash < '8'")
                    if start_date == october
                    else facts_df
                ),
                start_date,
                end_date,
                run_no,
            )
            if start_date == october:
                raise InterruptedError

    observations_df = read_prices(spark, messy_dir, MARKET)
    mart = Mart(spark, str(tmp_path))
    with pytest.raises(InterruptedError):
        backfill(InterruptedMart(spark, str(tmp_path)), observations_df, MARKET)
    assert BackfillProgress(mart).is_done(parse_date("2024-09-01"))
    assert backfill(mart, observations_df, MARKET) == [
        october,
        parse_date("2024-11-01"),
        parse_date("2024-12-01"),
    ]
    assert backfill(mart, observations_df, MARKET) == []

    columns = ["date_id", "url_hash", "price", "brand_hash", "category_hash"]
    expected = run_sql(
        messy_dir,
        f"SELECT {', '.join(columns)} FROM ({sql.UNIFIED_FACT}) WHERE source = 'market'",
    )
    assert_rows_equal(mart.described_facts().select(columns), expected)


def test_completed_month_loads_late_arriving_rows_only_when_reprocessed(
    spark, tmp_path
):
    mart = Mart(spark, str(tmp_path))
    initial_rows = [(parse_timestamp("2023-12-31 23:59:59.999999"), "a", 1, "X", "c")]
    backfill(mart, create_df(spark, OBSERVATION_SCHEMA, initial_rows), MARKET)
    with_late_row_df = create_df(
        spark,
        OBSERVATION_SCHEMA,
        [*initial_rows, (parse_timestamp("2023-12-01"), "b", 2, "Y", "c")],
    )
    assert backfill(mart, with_late_row_df, MARKET) == []
    backfill(mart, with_late_row_df, MARKET, redo=True)
    assert_rows_equal(
        mart.described_facts().select("price", "brand"), [(1, "X"), (2, "Y")]
    )


def test_merge_preserves_snapshot_isolation_and_is_idempotent(spark, tmp_path):
    schema = "url string, created_at timestamp_ntz, price int"
    early = parse_timestamp("2024-11-30 09:00")
    late = parse_timestamp("2024-11-30 10:00")
    other_day = parse_timestamp("2024-11-01")
    price_table = DailyPriceTable(spark, str(tmp_path))
    price_table.merge(
        create_df(
            spark, schema, [("a", early, 1), ("b", late, 2), ("c", other_day, 3)]
        ),
        "first",
    )
    first_snapshot_df = price_table.read("first").select("url", "price")

    updates_df = create_df(
        spark, schema, [("a", late, 9), ("a", late, 8), ("b", late, 1), ("d", early, 4)]
    )
    price_table.merge(updates_df, "second")
    expected = [
        ("a", 8, "updated"),
        ("b", 2, "kept"),
        ("c", 3, "kept"),
        ("d", 4, "inserted"),
    ]
    assert_rows_equal(
        price_table.read("second").select("url", "price", "action"), expected
    )
    assert_rows_equal(first_snapshot_df, [("a", 1), ("b", 2), ("c", 3)])
    price_table.merge(updates_df, "third")
    assert_rows_equal(
        price_table.read("third").select("url", "price", "action"),
        [(*row[:2], "kept") for row in expected],
    )


def test_feed_to_mart_pipeline_is_idempotent(spark, messy_dir, tmp_path):
    feed_to_mart_run(spark, messy_dir, str(tmp_path))
    assert_matches_sql(
        feed_to_mart_run(spark, messy_dir, str(tmp_path)),
        messy_dir,
        sql.ENRICHED_FEED_FACT,
    )
    failed_checks_df = spark.read.parquet(
        f"{tmp_path}/marts/market/test_report"
    ).filter("not passed")
    assert_rows_equal(
        failed_checks_df.select("column_name", "test"), [("day", "relationships")]
    )


def create_price_history(spark, num_days):
    """Create daily price observations for 500 products over `num_days` days, starting on 2024-01-01."""
    return spark.range(500 * num_days).selectExpr(
        "timestamp_ntz'2024-01-01 10:00:00' + make_dt_interval(int(id div 500)) AS created_at",
        "string(id % 500) AS item_url",
        "5 AS price",
        "'X' AS brand",
        "'c' AS category",
    )


def test_daily_load_from_warehouse_scans_only_latest_day(spark, tmp_path):
    def count_rows_read(num_days):
        warehouse = ParquetWarehouse(spark, f"{tmp_path}/{num_days}")
        warehouse.load(create_price_history(spark, num_days), "prices")
        with measured_work(spark) as metrics:
            load_latest_day(
                Mart(spark, f"{tmp_path}/{num_days}/mart"),
                warehouse.read_newest_day("prices"),
                MARKET,
            )
        return metrics["read"]

    assert 500 <= count_rows_read(30) == count_rows_read(1)


def test_backfill_input_scans_do_not_grow_with_month_count(spark, tmp_path):
    def count_input_scans(num_days):
        create_price_history(spark, num_days).write.parquet(
            f"{tmp_path}/{num_days}/prices"
        )
        with measured_work(spark) as metrics:
            backfill(
                Mart(spark, f"{tmp_path}/{num_days}/mart"),
                spark.read.parquet(f"{tmp_path}/{num_days}/prices"),
                MARKET,
            )
        return metrics["read"] / (500 * num_days)

    assert 1 <= count_input_scans(120) == pytest.approx(count_input_scans(30), abs=0.1)


def test_backfill_does_not_mark_month_complete_before_it_ends(spark, tmp_path):
    observations_df = create_df(
        spark,
        OBSERVATION_SCHEMA,
        [(parse_timestamp("9999-12-31 23:59:59.999999"), "a", 1, "X", "c")],
    )
    mart = Mart(spark, str(tmp_path))
    assert (
        backfill(mart, observations_df, MARKET)
        == backfill(mart, observations_df, MARKET)
        == [parse_date("9999-12-01")]
    )
    assert mart.fact.read().count() == 1


def test_registered_mart_supports_sql_joins_and_quality_checks(spark, tmp_path):
    mart = Mart(spark, str(tmp_path))
    for timestamp in ("2019-12-31 09:00", "2020-01-01 09:00"):
        load_latest_day(
            mart,
            create_df(
                spark,
                OBSERVATION_SCHEMA,
                [(parse_timestamp(timestamp), "a", 1, "X", "c")],
            ),
            MARKET,
        )
        mart.register("shop")
    publish_calendar(spark, str(tmp_path), prefix="shop_")
    joined_df = spark.sql("""
        SELECT brand, category, month_year FROM shop_fact JOIN shop_dim_brands USING (brand_hash)
        JOIN shop_dim_categories USING (category_hash) LEFT JOIN shop_dim_dates ON day = date_value
    """)
    assert_rows_equal(joined_df, [("X", "c", None), ("X", "c", "Jan 2020")])
    assert_rows_equal(
        mart.test().filter("not passed").select("column_name", "failures"), [("day", 1)]
    )


def test_catalog_publish_is_idempotent(spark, data_dir, tmp_path):
    mart_catalog_publish(spark, data_dir, str(tmp_path))
    tables = spark.catalog.listTables()
    assert_matches_sql(
        mart_catalog_publish(spark, data_dir, str(tmp_path)),
        data_dir,
        sql.MONTHLY_CATEGORY_FIGURES,
    )
    assert spark.catalog.listTables() == tables
