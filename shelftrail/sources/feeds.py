"""Write records as numbered JSON array files, the feed exchange format.

Spark's writers choose their own file names and cannot write top-level arrays, so each file is assembled by an
aggregation and written by the task that holds it.
"""

from __future__ import annotations

import logging
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    format_string,
    lit,
    pmod,
    sort_array,
    struct,
    to_date,
    to_json,
    xxhash64,
)

from shelftrail.functions.times import TIME_FORMAT, as_file_date
from shelftrail.operators.skew import with_running_total
from shelftrail.session import is_local_mode, register_module_by_value
from shelftrail.sources import files

register_module_by_value(__name__)

log = logging.getLogger(__name__)

_FILE_NAME_FORMAT = "%s-%03d.json"

# Each day's records are hashed into this many buckets so that they can be numbered in parallel.
_BUCKETS_PER_DAY = 16_384


def resolve_task_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and path for use in a Python task."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def write_text_files(df: DataFrame, output_dir: str) -> None:
    """Write each row's ``content`` to its ``file_path``, relative to ``output_dir``.

    Each file is written atomically by moving it into place from a hidden temporary directory unique to this
    run, so task retries and speculative execution are safe.
    """
    spark = df.sparkSession
    uri = files.qualify_path(spark, output_dir)
    if uri.startswith("file:") and not is_local_mode(spark):
        log.warning(
            "%s is a local path; unless all executors mount it, each writes to its own disk",
            uri,
        )
    with files.temporary_folder(spark, uri, "_drafts") as temp_uri:
        write_batches = partial(_write_file_batches, uri, temp_uri)
        written = df.select("file_path", "content").mapInArrow(
            write_batches, "file_path string"
        )
        written.write.format("noop").mode("append").save()


def _write_file_batches(
    uri: str, drafts_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_task_file_system(uri)
    temp_dir = f"{root}/{posixpath.basename(drafts_uri)}"
    for batch in batches:
        paths = batch["file_path"].to_pylist()
        if any(".." in path.split("/") for path in paths):
            raise ValueError(f"a file path leads out of {uri}")
        for parent in {posixpath.dirname(path) for path in paths}:
            file_system.create_dir(f"{root}/{parent}")
        for path, content in zip(paths, batch["content"]):
            temp_path = f"{temp_dir}/{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(content.as_buffer())
            file_system.move(temp_path, f"{root}/{path}")
        yield batch.select(["file_path"])


def write_feed(
    records: DataFrame,
    landing_dir: str,
    source: str,
    key_columns: Sequence[str],
    records_per_file: int,
) -> None:
    """Write ``<source>/<yyyymmdd>-<NNN>.json`` by the date of ``created_at``.

    A day's files are numbered from 001 without gaps and only the last may be partially filled. ``key_columns``
    uniquely identify records and are not written; they make file assignment deterministic, so that a rerun
    produces the same files. ``records`` is evaluated several times, so it should be cheap to compute.
    """
    _check_no_stale_files(records, f"{landing_dir}/{source}", records_per_file)
    record = struct(*(name for name in records.columns if name not in key_columns))
    json_lines = records.select(
        *key_columns,
        as_file_date("created_at").alias("file_date"),
        to_json(
            record, {"ignoreNullFields": "false", "timestampNTZFormat": TIME_FORMAT}
        ).alias("line"),
    )
    bucket = pmod(xxhash64(key_columns[0]), lit(_BUCKETS_PER_DAY))
    numbered = with_running_total(
        json_lines, ["file_date"], bucket, key_columns, lit(1)
    )

    sorted_lines = sort_array(collect_list(struct("running_total", "line")))["line"]
    file_contents = (
        numbered.groupBy(
            "file_date", ceil(col("running_total") / records_per_file).alias("file_no")
        )
        .agg(
            concat(lit("[\n"), array_join(sorted_lines, ",\n"), lit("\n]")).alias(
                "content"
            )
        )
        .withColumn(
            "file_path",
            format_string(
                f"%s/{_FILE_NAME_FORMAT}", lit(source), "file_date", "file_no"
            ),
        )
    )
    write_text_files(file_contents, landing_dir)


def _check_no_stale_files(
    records: DataFrame, feed_dir: str, records_per_file: int
) -> None:
    """Fail before writing if any day already has more files than this export would produce."""
    if not files.exists(records.sparkSession, feed_dir):
        return
    daily_counts = records.groupBy(to_date("created_at").alias("day")).count()
    file_counts = daily_counts.select(
        as_file_date("day"), ceil(col("count") / records_per_file)
    )
    for date, file_count in file_counts.collect():
        stale_path = f"{feed_dir}/{_FILE_NAME_FORMAT % (date, file_count + 1)}"
        if files.exists(records.sparkSession, stale_path):
            raise FileExistsError(
                f"{stale_path} is left from a larger export of that day and would be staged too"
            )
