"""Reports on the files, records and fields in the landing directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    map_entries,
    octet_length,
    struct,
    transform,
)

from shelftrail.functions.documents import json_type, parse_object_array
from shelftrail.functions.numbers import parse_decimal_feed_price
from shelftrail.operators.columns import with_load_time
from shelftrail.operators.dedup import latest_per_key
from shelftrail.plans.feed_typing import with_typed_fields
from shelftrail.plans.observations import priced_observations
from shelftrail.session import checkpoint
from shelftrail.shops import ALL_SHOPS
from shelftrail.sources.landing import (
    FeedFolder,
    describe_archive,
    feed_records,
    parse_feed_files,
    shop_folders,
)
from shelftrail.sources.tables import read_payloads, read_table, union_all

COMMON_FIELDS = dict.fromkeys(
    ("created_at", "sku", "name", "price", "item_url"), "string"
)


def records_with_lineage(
    spark: SparkSession, landing_dir: str, sources: Iterable[str] | None = None
) -> DataFrame:
    """Read the raw fields common to all shops, with lineage columns that trace each record to its file.

    ``last_updated`` is the timestamp of this run. Malformed files are skipped without failing the run.
    """
    source_names = sources or sorted(
        {*shop_folders(spark, landing_dir), *(shop.name for shop in ALL_SHOPS)}
    )
    feed_files = union_all(
        FeedFolder(spark, landing_dir, source).read() for source in source_names
    )
    records = feed_records(
        parse_feed_files(feed_files, COMMON_FIELDS),
        COMMON_FIELDS,
        "source",
        "file_path",
    )
    return with_load_time(records)


def current_feed_prices(archive: DataFrame) -> DataFrame:
    """Return each product's latest positive price in the valid feed files, along with its source file.

    This covers every shop that has a feed, including those without a warehouse table.
    """
    parsed = parse_feed_files(describe_archive(archive), COMMON_FIELDS)
    records = feed_records(parsed, COMMON_FIELDS, "source", "file_path")
    records = priced_observations(
        with_typed_fields(
            records.withColumn("price", parse_decimal_feed_price("price"))
        )
    )
    latest = latest_per_key(records, ["url", "source"], ["price", "name", "file_path"])
    return latest.select("source", "url", "name", "price", "created_at", "file_path")


def file_inventory(archive: DataFrame) -> DataFrame:
    """Summarize feed file counts, sizes and modification times per shop and file date, including malformed files."""
    files_with_size = describe_archive(archive).withColumn(
        "bytes", octet_length("content")
    )
    return files_with_size.groupBy("source", "file_date").agg(
        count("*").alias("files"),
        F.sum("bytes").alias("total_bytes"),
        count_if(col("bytes") == 0).alias("empty_files"),
        F.min("file_name").alias("first_file"),
        F.max("file_name").alias("last_file"),
        F.max("modified_at").alias("last_modified"),
    )


def field_profile(archive: DataFrame) -> DataFrame:
    """Count records and valid files per shop, top-level field and JSON type, with first and last seen times.

    Schema drift (a field added, removed or changing type) indicates a crawler change. ``share`` is the
    fraction of the shop's records that have the field with that type.
    """
    lineage_columns = ["source", "file_path", "modified_at"]
    record = explode(parse_object_array("content", "map<string, variant>")).alias(
        "record"
    )
    records = describe_archive(archive).select(*lineage_columns, record)

    # Each record also emits a sentinel entry with a null field name, so records are counted in the same pass.
    field_types = transform(
        map_entries("record"),
        lambda entry: struct(
            entry["key"].alias("field"), json_type(entry["value"]).alias("json_type")
        ),
    )
    fields = records.select(
        *lineage_columns, inline(concat(array_distinct(field_types), array(lit(None))))
    )
    counts_per_file = fields.groupBy(*lineage_columns, "field", "json_type").count()
    profile = checkpoint(
        counts_per_file.groupBy("source", "field", "json_type").agg(
            F.sum("count").alias("records"),
            count("*").alias("files"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
    )
    totals = profile.filter(isnull("field")).select(
        "source", col("records").alias("total")
    )
    share = (col("records") / col("total")).alias("share")
    field_stats = profile.dropna(subset="field").join(totals, "source")
    return field_stats.select(
        "source",
        "field",
        "json_type",
        "records",
        share,
        "files",
        "first_seen",
        "last_seen",
    )


def feed_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed file counts and sizes per shop and date; see :func:`file_inventory`."""
    return file_inventory(read_table(spark, data_dir, "feed_files"))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each shop's feed fields to detect schema drift from crawler changes; see :func:`field_profile`."""
    return field_profile(read_payloads(spark, data_dir, "feed_files"))


def feed_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current prices of all shops directly from their feed files; see :func:`current_feed_prices`."""
    return current_feed_prices(read_payloads(spark, data_dir, "feed_files"))
