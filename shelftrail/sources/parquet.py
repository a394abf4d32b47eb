"""Read and write plain Parquet datasets and catalog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth, lit, lpad, month, to_date, year
from pyspark.sql.types import StructType

from shelftrail.sources import files

MAX_ROWS_PER_FILE = 200_000
DATE_PARTITION_COLUMNS = ("year", "month", "day")


def with_date_partitions(df: DataFrame, date_column: str) -> DataFrame:
    """Add ``year``, ``month`` and ``day`` as zero-padded strings, so that partition directories sort by date."""
    date = to_date(date_column)
    return df.withColumns(
        {
            "year": lpad(year(date).cast("string"), 4, "0"),
            "month": lpad(month(date).cast("string"), 2, "0"),
            "day": lpad(dayofmonth(date).cast("string"), 2, "0"),
        }
    )


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    only_written_folders: bool = False,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
    rebalance: bool = True,
) -> None:
    """Write Parquet with a cap on rows per file.

    ``only_written_folders`` enables dynamic partition overwrite, which keeps partitions absent from ``df``.
    Partitioned writes are rebalanced: a small partition gets one file instead of one per task, and a
    skewed partition is split across several tasks. Single-partition writes can skip the rebalance.
    """
    output_df = (
        df.hint("rebalance", *partition_by) if partition_by and rebalance else df
    )
    options = {
        "maxRecordsPerFile": max_rows_per_file,
        "partitionOverwriteMode": "dynamic" if only_written_folders else "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    output_df.write.options(**options).partitionBy(*partition_by).mode(mode).parquet(
        path
    )


def write_by_date(
    df: DataFrame,
    path: str,
    date_column: str | None,
    mode: str = "overwrite",
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Write ``df`` partitioned by the year, month and day of ``date_column``, and read the table back."""
    if date_column not in df.columns:
        raise ValueError(
            f"date folders need a date column; {date_column!r} is not among {df.columns}"
        )
    output_df = with_date_partitions(df, date_column)
    write_parquet(
        output_df,
        path,
        DATE_PARTITION_COLUMNS,
        mode,
        max_rows_per_file=max_rows_per_file,
    )
    return read_parquet(df.sparkSession, path, output_df.schema)


def to_nullable_schema(schema: StructType | str) -> StructType:
    """Convert a schema or DDL string to its stored form, in which every column is nullable."""
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(lit(None).cast(to_nullable_schema(schema)).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table, empty if ``path`` does not exist. The schema keeps partition values like '08' as strings."""
    if not files.exists(spark, path):
        return create_empty_df(spark, schema)
    read_schema = to_nullable_schema(schema)
    return spark.read.schema(read_schema).parquet(path).select(read_schema.names)


def read_partitions(
    spark: SparkSession, path: str, partition_dirs: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given partition directories of the table at ``path`` without listing the rest of the table."""
    if not partition_dirs:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*partition_dirs)
        .select(schema.names)
    )


def overwrite_and_read(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``path`` with ``df`` and read it back."""
    write_parquet(df, path, partition_by)
    return read_parquet(df.sparkSession, path, df.schema)


def read_parquet_recursive(
    spark: SparkSession, path: str, schema_if_empty: StructType
) -> DataFrame:
    """Recursively read all Parquet files under an existing directory, regardless of subdirectory layout."""
    try:
        return spark.read.option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return create_empty_df(spark, schema_if_empty)


def save_bucketed_table(
    df: DataFrame,
    table: str,
    path: str,
    key: str,
    buckets: int,
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Save a catalog table bucketed and sorted by ``key``, so that joins and aggregations on it avoid a shuffle."""
    writer = (
        df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key, *sort_by)
    )
    writer.saveAsTable(table, format="parquet", mode="overwrite", path=path)
    return df.sparkSession.table(table)


def register_table(
    spark: SparkSession,
    table: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Register a Parquet directory's current contents as an external table. No data is written or removed.

    Fails if a managed table of that name exists, since dropping it would delete its files.
    """
    sql_args = {"table": table}
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).tableType == "EXTERNAL"
    ):
        spark.sql("DROP TABLE IDENTIFIER(:table)", sql_args)
    files.make_dirs(spark, path)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    statement = f"CREATE TABLE IDENTIFIER(:table) ({schema.toDDL()}) USING parquet {partition_clause} LOCATION :path"
    spark.sql(statement, {**sql_args, "path": files.qualify_path(spark, path)})
    if partition_by:
        spark.catalog.recoverPartitions(table)
