"""Test CLI commands in the order a scheduler would run them, using synthetic pages and feeds."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from shelftrail.cli import main
from shelftrail.jobs import JOBS
from shelftrail.plans.pricing.sql import PRICE_CHANGES, TOP_MOVERS
from shelftrail.session import get_checkpoint_dir
from shelftrail.sources.warehouse import ParquetWarehouse
from shelftrail.streaming.job import OBSERVATION_SCHEMA
from shelftrail.streaming.products import LatestPrices
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    parse_timestamp,
    create_df,
    parse_date,
    write_files,
    write_tables,
)

NOON = parse_timestamp("2024-11-24 12:00")


def run(spark, command):
    return main(command.split(), spark)


def test_end_to_end_from_scraped_page_to_validated_mart_and_analysis(
    spark, tmp_path, capsys
):
    card = "<a class=core href=/rice data-brand=Zorvan data-category=Food/Rice><div class=prc>LUM 1,299.50</div></a>"
    page = (1, 1, "u", NOON, f"<section class=card><article class=c-prd>{card}")
    data_dir = write_tables(tmp_path / "data", market_pages=[page])
    common_args = f"--warehouse {tmp_path}/warehouse --shop market"
    assert (
        run(spark, f"extract --data {data_dir} --output {tmp_path} --shop market") == 0
    )
    assert (
        run(spark, f"stage --landing {tmp_path}/landing --staging {tmp_path}/staging")
        == 0
    )
    assert (
        run(spark, f"append --staging {tmp_path}/staging --date 20241124 {common_args}")
        == 0
    )
    assert (
        run(spark, f"backfill --output {tmp_path}/marts --grain day {common_args}") == 0
    )
    assert run(spark, f"mart --output {tmp_path}/marts --grain day {common_args}") == 0
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/marts/market/fact").select("date_id", "price"),
        [(1732406400, 1299)],
    )

    assert (
        run(
            spark,
            f"run rolling_price_stats --data {tmp_path}/warehouse --output {tmp_path}",
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/rolling_price_stats").select("day", "price"),
        [(NOON.date(), 1299)],
    )

    assert (
        run(
            spark,
            f"mart --output {tmp_path}/marts --grain day --calendar-end 2024-01-01 {common_args}",
        )
        == 1
    )
    assert "fact.day relationships: 1" in capsys.readouterr().err


def test_new_shop_requires_only_configuration(spark, tmp_path):
    bakery_config = {
        "name": "bakery",
        "feed_fields": {"seenAt": "string", "itemName": "string"},
        "text_fields": ["itemName"],
        "time_fields": ["seenAt"],
        "time_formats": ["dd/MM/yyyy HH:mm", "yyyy-MM-dd'T'HH:mm:ss"],
    }
    feed = (
        '[{"itemName": " Bun "}, {"seenAt": "2024-03-10T02:30:00", "oven": {"no": 2}}]'
    )
    write_files(
        tmp_path,
        {
            "shops.json": json.dumps([bakery_config]),
            "landing/bakery/20241124-001.json": feed,
        },
    )
    common_args = f"--staging {tmp_path}/staging --config {tmp_path}/shops.json"
    run(spark, f"stage --landing {tmp_path}/landing {common_args}")
    run(spark, f"load --warehouse {tmp_path}/warehouse {common_args}")
    run(
        spark,
        f"stream-files --landing {tmp_path}/landing --output {tmp_path}/live --config {tmp_path}/shops.json",
    )
    loaded_df = ParquetWarehouse(spark, f"{tmp_path}/warehouse").read("bakery_prices")
    for df in loaded_df, spark.read.parquet(f"{tmp_path}/live/bakery/records"):
        expected = [
            (parse_timestamp("2001-01-01 01:01:01"), "Bun"),
            (parse_timestamp("2024-03-10 02:30"), None),
        ]
        assert_rows_equal(df.select("seen_at", "item_name"), expected)
    for directory in "staging/bakery", "live/bakery/records":
        extra_fields_df = spark.read.parquet(f"{tmp_path}/{directory}").select(
            "extra_fields"
        )
        assert_rows_equal(extra_fields_df, [(None,), (r'{"oven":"{\"no\":2}"}',)])


def test_inferred_shop_config_stages_all_fields(spark, tmp_path, capsys):
    record = {
        "created_at": " 2024-11-24 12:00:00",
        "itemName": " Bun ",
        "stockLeft": 3,
        "maker": {"town": "Zor"},
    }
    feeds = {
        "bakery/20241124-001.json": json.dumps([record], indent=1),
        "bakery/20241124-002.json": '[{"cut',
    }
    landing_dir = write_files(tmp_path / "landing", feeds)
    run(spark, f"describe --landing {landing_dir}")
    write_files(tmp_path, {"shops.json": capsys.readouterr().out})
    run(
        spark,
        f"stage --landing {landing_dir} --staging {tmp_path}/staging --config {tmp_path}/shops.json",
    )
    staged_df = spark.read.parquet(f"{tmp_path}/staging/bakery").select(
        "created_at", "item_name", "stock_left", "maker"
    )
    assert_rows_equal(staged_df, [(NOON, "Bun", 3, '{"town":"Zor"}')])


def test_archive_and_stream_commands_are_idempotent(spark, tmp_path):
    create_df(
        spark, OBSERVATION_SCHEMA, [(NOON, NOON, "u", "Zorvan", "Food", 5, None)]
    ).write.parquet(f"{tmp_path}/in")
    for _ in range(2):
        run(
            spark,
            f"archive --input {tmp_path}/in --output {tmp_path}/history --load-id first",
        )
        run(
            spark,
            f"stream latest-prices --input {tmp_path}/in --output {tmp_path}/live --batch-files 10",
        )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/history").select("day", "price"),
        [(parse_date("2024-11-24"), 5)],
    )
    assert_rows_equal(
        LatestPrices(spark, f"{tmp_path}/live").result().select("price", "row_count"),
        [(5, 1)],
    )


def test_runs_job_by_name_with_parameters(spark, messy_dir, tmp_path):
    common_args = f"--data {messy_dir} --output {tmp_path}"
    run(spark, f"run price_change_events {common_args}")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/price_change_events"), messy_dir, PRICE_CHANGES
    )

    run(
        spark,
        f"run top_price_movers {common_args} --set top=1 --set event_day=20241001",
    )
    top_mover_sql = f"SELECT * FROM ({TOP_MOVERS}) WHERE rank = 1"
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/top_price_movers"), messy_dir, top_mover_sql
    )

    assert run(spark, f"run mart_test_report {common_args} --set must_pass=true") == 1


@pytest.mark.parametrize(
    "command",
    [
        "run top_price_movers --data d --output o --set top=many",
        "run top_price_movers --data d --output o --set colour=red",
        "stage --landing l --staging s --shop bakery",
        "stage --landing l --staging s --date tomorrow",
        "stream-files --landing l --output o",
    ],
)
def test_invalid_options_exit_with_status_two(spark, command):
    with pytest.raises(SystemExit, match="2"):
        run(spark, command)


def test_every_job_is_listed_and_documented(capsys):
    assert main(["jobs"]) == 0
    jobs_output = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in JOBS if name not in jobs_output or f"`{name}`" not in readme
    ] == []


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_catch_up_and_compact_commands(spark, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing",
        {"market/20241124-001.json": json.dumps([{"created_at": str(NOON)}])},
    )
    run(
        spark,
        f"catch-up --landing {landing_dir} --staging {tmp_path}/staging --warehouse {tmp_path}/warehouse",
    )
    ParquetWarehouse(spark, f"{tmp_path}/warehouse").read(
        "market_prices"
    ).write.parquet(f"{tmp_path}/in")
    for load_id in "ab":
        run(
            spark,
            f"archive --input {tmp_path}/in --output {tmp_path}/history --load-id {load_id} --add",
        )
    run(spark, f"compact --output {tmp_path}/history")
    [compacted_file] = tmp_path.glob("history/*compacted*/day=2024-11-24/*.parquet")
    assert_rows_equal(
        spark.read.parquet(str(compacted_file)).select("created_at"), 2 * [(NOON,)]
    )
