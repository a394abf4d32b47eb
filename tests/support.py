"""Shared test helpers for building small tables and comparing results against DuckDB."""

from __future__ import annotations

import datetime
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelftrail.sources.tables import SCHEMAS

Rows = DataFrame | pa.Table | Iterable[tuple]


def parse_timestamp(text: str) -> datetime.datetime:
    """Parse an ISO 8601 timestamp string."""
    return datetime.datetime.fromisoformat(text)


def parse_date(text: str) -> datetime.date:
    """Parse an ISO 8601 date string."""
    return datetime.date.fromisoformat(text)


def _to_arrow_table(schema: str, records: Iterable[tuple | dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(arrow_schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, records: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    return spark.createDataFrame(
        _to_arrow_table(schema, records), StructType.fromDDL(schema)
    )


def write_tables(directory: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write all tables as Parquet and return the directory path. Unspecified tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, ())), directory / f"{name}.parquet"
        )
    return str(directory)


def write_files(directory: Path, contents: dict[str, str]) -> str:
    """Write text files at the given relative paths and return the directory path."""
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(content, encoding="utf-8")
    return str(directory)


def read_records(data_dir: str, table: str) -> list[dict]:
    """Read a table's rows as dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value:.6g}" if isinstance(value, float) else "" for value in row
    ]


def collect_sorted_rows(table: Rows) -> list[tuple]:
    """Collect rows as tuples, sorted deterministically by value."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    tuples = (
        zip(*(column.to_pylist() for column in table.columns))
        if isinstance(table, pa.Table)
        else table
    )
    return sorted(tuples, key=_sort_key)


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_rows_equal(actual: Rows, expected: Rows) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the DuckDB query result."""
    actual = actual_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names, actual.schema.names
    assert actual.schema.types == expected.schema.types, actual.schema.types
    assert_rows_equal(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark configs. On exit they reset to their defaults, not their previous values."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the rows ``read`` from files and ``shuffled`` by the block's jobs, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }:
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
