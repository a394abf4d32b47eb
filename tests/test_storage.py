"""Tests for staging, tables and warehouses, including interrupted writes. The corrupt files are synthetic."""

import json
import math
import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, raise_error, when

from shelftrail.plans.staging.feed_reports import records_with_lineage
from shelftrail.plans.warehouse.history import DailyHistory, partitioned_history_write
from shelftrail.plans.warehouse.sql import HISTORY_FOLDER_TOTALS
from shelftrail.sources.commits import PartitionOverwriteTable
from shelftrail.sources.feeds import write_text_files
from shelftrail.sources.insert_only import InsertOnlyTable
from shelftrail.sources.parquet import write_by_date
from shelftrail.sources.tables import SCHEMAS, read_table
from shelftrail.sources.warehouse import ParquetWarehouse
from tests.support import (
    assert_rows_equal,
    parse_timestamp,
    create_df,
    parse_date,
    collect_sorted_rows,
    run_sql,
    write_files,
)

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


def inject_failure(df, col_name, condition):
    """Return the same rows, but make evaluating `col_name` fail on any row matching `condition`."""
    failing_col = when(expr(condition), raise_error("stopped")).otherwise(col(col_name))
    return df.repartition(2).withColumn(col_name, failing_col)


@pytest.fixture
def landing(tmp_path):
    record = {
        "created_at": "2024-12-03 10:00:00",
        "sku": " a\t ",
        "price": "12.50",
        "item_url": "u",
        "shippingInfo": {"days": 2},
    }
    return write_files(
        tmp_path / "landing",
        {
            "market/20241203-001.json": json.dumps([record, {"sku": "b"}], indent=2),
            "market/20241203-002.json": '[{"sku": "cut off"}, {"sku":',
            "market/20241203-003.json": "",
            "market/20241204-001.json": '[{"sku": "c"}]',
            "market/20241204-002.json.tmp": '[{"sku": "other suffix"}]',
            "market/old/20241204-003.json": '[{"sku": "deeper"}]',
            "market/batch=1/20241204-004.json": '[{"sku": "deeper"}]',
            "bakery/20241204-001.json": '[{"sku": "d"}]',
        },
    )


def test_declared_schemas_match_sample_tables(spark, sample_dir):
    for table in SCHEMAS:
        assert (
            read_table(spark, sample_dir, table).dtypes
            == spark.read.parquet(f"{sample_dir}/{table}.parquet").dtypes
        )


def test_lineage_records_source_file_and_single_load_timestamp(spark, landing):
    records_df = records_with_lineage(spark, landing)
    expected = [
        ("market/20241203-001.json", " a\t "),
        ("market/20241203-001.json", "b"),
        ("market/20241204-001.json", "c"),
        ("bakery/20241204-001.json", "d"),
    ]
    assert_rows_equal(records_df.select("file_path", "sku"), expected)
    assert (
        len(
            {
                *collect_sorted_rows(records_df.select("last_updated")),
                *collect_sorted_rows(records_df.select("last_updated")),
            }
        )
        == 1
    )


def test_re_adding_dropped_column_does_not_restore_old_values(spark, tmp_path):
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    warehouse.load(create_df(spark, "price int, note string", [(1, "old")]), "t")
    warehouse.append_changed(create_df(spark, "price bigint", [(2**40,)]), "t")
    warehouse.append_changed(
        create_df(spark, "note string, price int", [("new", 3)]), "t"
    )
    warehouse.load(create_df(spark, "price int", [(4,)]), "t")
    assert warehouse.read("t").dtypes == [("note", "string"), ("price", "bigint")]
    assert_rows_equal(
        warehouse.read("t"), [(None, 1), (None, 2**40), ("new", 3), (None, 4)]
    )


def test_read_ignores_incomplete_commit(spark, tmp_path):
    table = PartitionOverwriteTable(
        spark, str(tmp_path), "value int, part string", partition="part"
    )
    table.commit(
        create_df(spark, "value int, part string", [(1, "08"), (2, "09")]), "first"
    )
    write_files(
        tmp_path, {"commit=000000002-second/part=08/half-written.parquet": "PAR1"}
    )
    assert_rows_equal(table.read(), [(1, "08"), (2, "09")])
    table.commit(create_df(spark, "value int, part string", [(3, "09")]), "second")
    assert_rows_equal(table.read(), [(1, "08"), (3, "09")])
    assert_rows_equal(table.read(before="second"), [(1, "08"), (2, "09")])
    assert table.superseded() == [f"file:{tmp_path}/commit=000000001-first/part=09"]


def test_late_load_rewrites_only_affected_partitions_and_recovers_from_failure(
    spark, tmp_path
):
    schema = "created_at timestamp_ntz, price int"
    day1, day2, day3 = (parse_timestamp(f"2024-11-0{day} 10:00") for day in (1, 2, 3))
    initial_df = create_df(spark, schema, [(day1, 1), (day2, 2)])
    late_df = create_df(spark, schema, [(day2, 2), (day3, None)])
    history = DailyHistory(spark, str(tmp_path), initial_df.schema)
    history.take_in(initial_df, "initial")
    with pytest.raises(SPARK_EXCEPTIONS):
        history.take_in(inject_failure(late_df, "price", "price is null"), "late")
    assert_rows_equal(history.table.read().drop("day"), initial_df)
    for _ in range(2):
        history.take_in(late_df, "late")
    expected = [
        (day1.date(), 1, 1, 1, False),
        (day2.date(), 1, 2, 4, True),
        (day3.date(), 0, 1, None, True),
    ]
    assert_rows_equal(history.report("late"), expected)
    assert len(list(tmp_path.glob("*/day=2024-11-01"))) == 1


def test_task_retries_do_not_duplicate_output(spark, tmp_path):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("the executor was lost")

    files_df = spark.range(6, numPartitions=2).selectExpr(
        "concat('market/', id) AS file_path", "string(id) AS content"
    )
    flaky_df = files_df.mapInArrow(fail_at_end_of_first_attempt, files_df.schema)
    write_text_files(flaky_df, f"{tmp_path}/landing")
    written_files = [
        (path.name, path.read_text()) for path in tmp_path.glob("landing/*/*")
    ]
    assert sorted(written_files) == [
        (str(file_id), str(file_id)) for file_id in range(6)
    ]

    table = InsertOnlyTable(
        spark, f"{tmp_path}/table", "file_path string, content string", "file_path"
    )
    for _ in range(2):
        table.insert_unseen(flaky_df)
    assert_rows_equal(table.read(), files_df)


def test_write_text_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(SPARK_EXCEPTIONS, match="leads out of"):
        write_text_files(
            create_df(spark, "file_path string, content string", [("../out", "")]),
            f"{tmp_path}/landing",
        )
    assert list(tmp_path.rglob("*")) == [tmp_path / "landing"]


def test_history_partitions_contain_all_rows(spark, data_dir):
    report = partitioned_history_write(spark, data_dir).toArrow()
    assert_rows_equal(report.select(range(5)), run_sql(data_dir, HISTORY_FOLDER_TOTALS))
    for partition in report.to_pylist():
        assert (
            partition["largest_file"]
            <= partition["row_count"]
            <= partition["files"] * partition["largest_file"]
        )


def test_write_by_date_limits_rows_per_file_and_requires_date_column(spark, tmp_path):
    df = create_df(spark, "seen date", 25 * [(parse_date("2024-08-01"),)])
    write_by_date(df, str(tmp_path), "seen", max_rows_per_file=10)
    assert len(list(tmp_path.glob("year=2024/month=08/day=01/*.parquet"))) == 3
    with pytest.raises(ValueError, match="need a date column"):
        write_by_date(df, str(tmp_path), None)


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(
    spark, tmp_path
):
    schema = "created_at timestamp_ntz, loaded_at timestamp_ntz, price int"
    day1 = parse_timestamp("2024-11-01")
    day2 = parse_timestamp("2024-11-02")
    batches = [
        [(day1, day1, 1), (day2, day1, None)],
        [(day2, day2, 2)],
        [(day2, day2, 2)],
    ]
    history = DailyHistory(spark, str(tmp_path), create_df(spark, schema, []).schema)
    for batch_id, batch in enumerate(batches):
        history.append(create_df(spark, schema, batch), str(batch_id))
    write_files(
        tmp_path,
        {
            "commit=000000004-compacted.stopped/day=2024-11-02/half-written.parquet": "PAR1"
        },
    )
    assert_rows_equal(
        history.compact(),
        [(day1.date(), 1, 1, False, 1, 1, 1), (day2.date(), 3, 1, True, 3, 2, 4)],
    )
    assert (
        history.compact().filter("rewritten").isEmpty()
        and len(history.table.labels()) == 4
    )
    assert_rows_equal(history.table.read().drop("day"), sum(batches, []))
    assert (
        len(list(tmp_path.glob("*/day=2024-11-01"))) == 1
        and len(history.table.superseded()) == 3
    )


def test_large_partition_of_identical_rows_compacts_to_under_twice_minimum_file_count(
    spark, tmp_path
):
    table = PartitionOverwriteTable(
        spark, str(tmp_path), "value int, part string", partition="part"
    )
    duplicates_df = spark.range(450_000, numPartitions=9).selectExpr(
        "1 AS value", "'08' AS part"
    )
    table.commit(duplicates_df, "small", rebalance=False)
    table.compact()
    [(_, file_count, row_count)] = collect_sorted_rows(table.file_counts())
    assert 3 <= file_count < 6 and row_count == 450_000
