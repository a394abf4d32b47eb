"""Tests for streaming jobs: business rules, and consistent results across batch boundaries and restarts."""

import json
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from shelftrail.sources import files
from shelftrail.streaming.categories import CrawlSessions, DailyCategoryStats
from shelftrail.streaming.facts import FactAppender
from shelftrail.streaming.job import OBSERVATION_SCHEMA, stream_observations
from shelftrail.streaming.products import LatestPrices, PriceAlerts
from shelftrail.streaming.tables import BatchTable, UpsertTable
from tests.support import (
    assert_rows_equal,
    parse_timestamp,
    create_df,
    measured_work,
    parse_date,
    read_records,
    collect_sorted_rows,
)


def make_observation(created_at, loaded_at, price, prev_price=None):
    return (
        parse_timestamp(f"2024-11-{created_at}"),
        parse_timestamp(f"2024-11-{loaded_at}"),
        "u",
        "Zorvan",
        "Food/Rice",
        price,
        prev_price,
    )


def run_batches(job, *batches):
    """Process each list of rows as one micro-batch, restarting the job between batches."""
    input_dir = f"{job.folder}/inbox"
    for batch in batches:
        create_df(job.spark, OBSERVATION_SCHEMA, batch).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
        job.run(stream_observations(job.spark, input_dir))
    return job.result()


@pytest.mark.parametrize(
    "job_type",
    [FactAppender, LatestPrices, PriceAlerts, DailyCategoryStats, CrawlSessions],
)
def test_results_are_unaffected_by_split_loads_and_failure_between_writes(
    spark, messy_dir, tmp_path, monkeypatch, job_type
):
    observations = sorted(
        read_records(messy_dir, "market_prices"), key=lambda row: row["loaded_at"]
    )
    expected = collect_sorted_rows(
        run_batches(job_type(spark, f"{tmp_path}/at-once"), observations)
    )
    load_times = [row["loaded_at"] for row in observations]
    first_split, second_split, *_ = (
        index
        for index in range(300, 900, 50)
        if load_times[index - 1] == load_times[index]
    )
    original_write = BatchTable.write
    monkeypatch.setattr(UpsertTable, "FULL_COPY_EVERY", 2)

    def write_then_fail(table, batch, batch_id):
        original_write(table, batch, batch_id)
        raise InterruptedError("stopped after a write")

    job = job_type(spark, f"{tmp_path}/in-parts")
    assert job.result().isEmpty()
    run_batches(job, observations[:first_split])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped after a write"
    ):
        patch.setattr(BatchTable, "write", write_then_fail)
        run_batches(job, observations[first_split:second_split])
    assert expected
    assert_rows_equal(run_batches(job, observations[second_split:]), expected)


def test_fact_appender_keeps_earliest_load_and_quarantines_too_late_rows(
    spark, tmp_path
):
    job = FactAppender(spark, str(tmp_path))
    later_batch = [
        make_observation("01 09:00", "02 11:00", 5),
        make_observation("01 10:00", "04 10:00", 7),
        make_observation("01 09:30", "04 10:00", 8),
    ]
    facts_df = run_batches(
        job,
        [make_observation("01 09:00", "01 11:00", 20)],
        [],
        [make_observation("01 09:00", "01 11:00", 10)],
        later_batch,
    )
    assert_rows_equal(facts_df.select("price"), [(10,), (7,)])
    assert_rows_equal(job.too_late.read().select("price"), [(8,)])
    assert_rows_equal(job.dimensions.brands.read().select("brand"), [("Zorvan",)])


def test_load_split_across_batches_emits_one_alert(spark, tmp_path):
    job = PriceAlerts(spark, str(tmp_path))
    later_batch = [make_observation("03", "03", 46), make_observation("04", "04", 42)]
    alerts_df = run_batches(
        job,
        [make_observation("01", "01", 100)],
        [make_observation("02", "02", 90)],
        [],
        [make_observation("02", "02", 50)],
        later_batch,
    )
    assert_rows_equal(alerts_df, [("u", parse_timestamp("2024-11-02"), 50, 100, 50.0)])


def test_late_row_updates_aggregates_but_not_latest_price(spark, tmp_path):
    latest_df = run_batches(
        LatestPrices(spark, str(tmp_path)),
        [make_observation("05", "05", 20)],
        [make_observation("01", "20", 5)],
    )
    assert_rows_equal(
        latest_df,
        [
            (
                "u",
                20,
                parse_timestamp("2024-11-05"),
                parse_timestamp("2024-11-01"),
                5,
                20,
                2,
            )
        ],
    )


def test_job_with_trigger_interval_keeps_running(spark, tmp_path):
    job = LatestPrices(spark, str(tmp_path))
    input_dir = f"{tmp_path}/inbox"
    run_batches(job, [make_observation("01", "01", 20)])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            job.run, stream_observations(spark, input_dir), "100 milliseconds"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            create_df(
                spark, OBSERVATION_SCHEMA, [make_observation("02", "02", 30)]
            ).coalesce(1).write.mode("append").parquet(input_dir)
            # The first call may return based on a directory listing that started before the file was written.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    future.result()
    assert_rows_equal(job.result().select("price", "row_count"), [(30, 2)])


def test_duplicate_can_flag_promotion_but_is_counted_once(spark, tmp_path):
    stats_df = run_batches(
        DailyCategoryStats(spark, str(tmp_path)),
        [make_observation("01", "01", 10)],
        [make_observation("01", "02", 10, 15), make_observation("01", "02", 20)],
        [make_observation("01", "04", 10, 15), make_observation("01", "05", 99)],
    )
    assert_rows_equal(
        stats_df, [(parse_date("2024-11-01"), "Food", 2, 15.0, 10, 20, 1)]
    )


def test_future_event_time_drops_no_rows_and_expired_state_is_evicted(spark, tmp_path):
    job = DailyCategoryStats(spark, str(tmp_path))
    stats_df = run_batches(
        job,
        [make_observation("01", "01", 1), make_observation("28", "01", 9)],
        [make_observation("10", "10", 2)],
        [make_observation("07", "10", 3)],
        [make_observation("07", "10", 4), make_observation("28", "10", 9)],
    )
    expected_counts = {"01": 1, "07": 2, "10": 1, "28": 1}
    assert_rows_equal(
        stats_df.select("day", "observations"),
        [
            (parse_date(f"2024-11-{day}"), count)
            for day, count in expected_counts.items()
        ],
    )
    state_df = spark.read.format("statestore").load(f"{tmp_path}/position")
    assert_rows_equal(state_df.select("key.price"), [(2,), (3,), (4,), (9,)])


def test_late_row_merges_two_sessions(spark, tmp_path):
    first_batch = [
        make_observation("01 23:30", "02", 1),
        make_observation("02 00:30", "02", None),
        make_observation("02 01:00:00.000001", "02", 1),
    ]
    sessions_df = run_batches(
        CrawlSessions(spark, str(tmp_path)),
        first_batch,
        [make_observation("02 00:00", "03", 1)],
    )
    assert_rows_equal(
        sessions_df.select("started_at", "row_count", "unpriced"),
        [(first_batch[0][0], 3, 1), (first_batch[2][0], 1, 0)],
    )


def test_session_closes_only_after_gap_and_allowed_lateness_elapse(spark, tmp_path):
    job = CrawlSessions(spark, str(tmp_path))
    run_batches(
        job,
        [
            make_observation("01 10:00", "01 11:00", 1),
            make_observation("01 12:00", "01 13:00", 1),
            make_observation("04 12:00", "04 12:30", 1),
        ],
    )
    assert_rows_equal(
        job.sessions.left_open(1).select("started_at"),
        [
            (parse_timestamp("2024-11-01 12:00"),),
            (parse_timestamp("2024-11-04 12:00"),),
        ],
    )
    assert_rows_equal(
        run_batches(job, [make_observation("01 12:30", "04 12:30", 1)]).select(
            "row_count"
        ),
        [(1,), (2,), (1,)],
    )


def test_upsert_table_writes_deltas_and_reads_from_latest_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(UpsertTable, "FULL_COPY_EVERY", 2)
    table = UpsertTable(spark, str(tmp_path), "key string, value int", ["key"])
    for batch_id, changes in enumerate(
        [[("a", 0), ("b", 0)], [("a", 1)], [("c", 2)], [("b", 3)]]
    ):
        table.upsert(create_df(spark, "key string, value int", changes), batch_id)
    assert_rows_equal(table.batch(1), [("a", 1)])
    assert_rows_equal(table.read(), [("a", 1), ("b", 3), ("c", 2)])
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=2",
        "batch=3",
    }


def test_last_batch_lists_files_only_when_hint_is_unusable(
    spark, tmp_path, monkeypatch
):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    hint_path = tmp_path / "_last_batch"
    assert table.last_batch() == -1
    for batch_id in range(3):
        table.write(spark.range(1), batch_id)
    with monkeypatch.context() as patch:
        patch.delattr(files, "find")
        assert table.last_batch() == 2
        files.write_hint(spark, str(hint_path), 0)
        assert table.last_batch() == 2
    files.write_hint(spark, str(hint_path), 9)
    assert table.last_batch() == 2
    hint_path.write_bytes(b"")
    assert table.last_batch() == 2


def test_small_batch_shuffles_only_matching_upsert_table_keys(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "key bigint, version int", ["key"])
    for batch_id in range(2):
        table.upsert(
            spark.range(5000).selectExpr("id AS key", f"{batch_id} AS version"),
            batch_id,
        )
    with measured_work(spark) as metrics:
        assert_rows_equal(
            table.with_stored(create_df(spark, "key bigint", [(7,)]), 2).select(
                "stored.*"
            ),
            [(7, 1)],
        )
    assert 0 < metrics["shuffled"] < 20
