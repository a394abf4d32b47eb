"""Split a table into random chunks of roughly equal size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelftrail.operators.columns import column

CHUNK_SEED = 1234

# Identify each row of a Parquet scan, including duplicates, regardless of where the files are stored.
ROW_POSITION_COLUMNS = (
    "_metadata.file_name",
    "_metadata.file_size",
    "_metadata.row_index",
)


def assign_chunks(
    df: DataFrame,
    chunk_size: int,
    identity: Sequence[str] = (),
    seed: int = CHUNK_SEED,
    copies_per_task: int = 50_000,
) -> DataFrame:
    """Add a ``chunk_id`` column ranging from 0 to ``max(rows // chunk_size, 1) - 1``.

    The id is a seeded hash, so unlike a random number it is stable across repartitioning and task
    retries. If ``identity`` lists columns that form a unique key, no shuffle is needed. Otherwise each
    row is hashed on its values and its index among duplicates, which spreads duplicates across all chunks.
    """
    if chunk_size < 1:
        raise ValueError("chunk_size must be at least 1")
    n_chunks = max(df.count() // chunk_size, 1)
    input_cols = [column(name) for name in df.columns]
    keyed_df = df if identity else _with_copy_number(df, copies_per_task)
    row_hash = xxhash64(lit(seed), *(identity or [*input_cols, "_copy"]))
    return keyed_df.select(*input_cols, pmod(row_hash, lit(n_chunks)).alias("chunk_id"))


def _with_copy_number(df: DataFrame, copies_per_task: int) -> DataFrame:
    """Number duplicate rows in ``_copy`` by counting them and exploding the counts back into rows.

    A row with more than ``copies_per_task`` copies is exploded across several tasks.
    """
    row_counts = df.groupBy(*map(column, df.columns)).agg(count("*").alias("_copies"))
    is_hot = col("_copies") > copies_per_task
    range_starts = explode(sequence(lit(1), "_copies", lit(copies_per_task)))
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    hot_ranges = (
        row_counts.filter(is_hot)
        .withColumn("_start", range_starts)
        .repartition(n_partitions)
    )
    ranges = (
        row_counts.filter(~is_hot).withColumn("_start", lit(1)).unionByName(hot_ranges)
    )
    copy_numbers = sequence(
        "_start", least(col("_start") + (copies_per_task - 1), "_copies")
    )
    return ranges.withColumn("_copy", explode(copy_numbers))
