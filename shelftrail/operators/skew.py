"""Data skew mitigation: salted joins, bucketed running totals and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from shelftrail.operators.columns import column
from shelftrail.session import checkpoint

ROWS_PER_TASK = 200_000
BROADCAST_BYTES = 64 * 1024 * 1024

# Maximum number of hot keys to broadcast, largest first. Any others are handled by a shuffle join.
BROADCAST_KEYS = 10_000


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work.

    Parallelism would otherwise be limited by the number of Parquet row groups. A table that
    already has more partitions than cores is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


class HotKeys:
    """Detect and salt keys whose ``size_column`` in ``summary`` (one row per key) exceeds ``rows_per_task``.

    Adaptive query execution cannot split a skewed join against an aggregate on the same key, and it measures
    compressed bytes, which understates duplicate rows. Each hot key is therefore salted in proportion to its row count.
    """

    def __init__(
        self,
        summary: DataFrame,
        keys: Sequence[str],
        size_column: str,
        extra_columns: Sequence[str] = (),
        rows_per_task: int = ROWS_PER_TASK,
        broadcast_keys: int = BROADCAST_KEYS,
    ) -> None:
        self._keys = list(keys)
        self._salts = greatest(ceil(col(size_column) / rows_per_task), lit(1))
        hot_keys = summary.filter(col(size_column) > rows_per_task)
        self._all = hot_keys.select(*keys, *extra_columns, self._salts.alias("_salts"))
        self._heaviest = (
            self._all.orderBy(desc("_salts"), *keys).limit(broadcast_keys).toArrow()
        )
        self._may_be_more = len(self._heaviest) == broadcast_keys

    def __bool__(self) -> bool:
        return len(self._heaviest) > 0

    def salted(self, df: DataFrame) -> DataFrame:
        """Add ``_salt`` and the summary's ``extra_columns``, which are 0 and null respectively for non-hot keys.

        The salt hash includes the partition ID, so duplicate rows from different partitions are spread out.
        """

        def compute_salt(default_salts: int) -> Column:
            row_hash = xxhash64(spark_partition_id(), *map(column, df.columns))
            return pmod(row_hash, coalesce("_salts", lit(default_salts)))

        top_keys = df.sparkSession.createDataFrame(self._heaviest, self._all.schema)
        with_salt_counts = df.join(broadcast(top_keys), self._keys, "left")
        if self._may_be_more:
            # The last broadcast key's salt count is an upper bound for the remaining keys, so use it to salt this join too.
            fallback_salts = self._heaviest["_salts"][-1].as_py()
            replicated_keys = _replicate_per_salt(
                self._all, greatest("_salts", lit(fallback_salts))
            )
            presalted = with_salt_counts.select(
                *map(column, df.columns), compute_salt(fallback_salts).alias("_salt")
            )
            with_salt_counts = presalted.join(
                replicated_keys.hint("merge"), [*self._keys, "_salt"], "left"
            )
        return with_salt_counts.withColumn("_salt", compute_salt(1)).drop("_salts")

    def join(self, df: DataFrame, other: DataFrame) -> DataFrame:
        """Inner join the summarised ``df`` to ``other``, salting hot keys. ``other`` must include the summary's size column."""
        if not self:
            return df.join(other, self._keys)
        return (
            self.salted(df)
            .join(_replicate_per_salt(other, self._salts), [*self._keys, "_salt"])
            .drop("_salt")
        )


def _replicate_per_salt(df: DataFrame, num_salts: Column) -> DataFrame:
    return df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    size_column: str,
    rows_per_task: int = ROWS_PER_TASK,
    broadcast_keys: int = BROADCAST_KEYS,
) -> DataFrame:
    """Join ``df`` to its ``summary``, which has one row per key with the row count in ``size_column``.

    :class:`HotKeys` are salted. Filter the result rather than the summary: keys missing from the summary are not salted.
    """
    return HotKeys(summary, keys, size_column, (), rows_per_task, broadcast_keys).join(
        df, summary
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    max_bytes: int = BROADCAST_BYTES,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Inner join to a derived lookup table with one row per key, broadcasting it only if it fits in ``max_bytes``.

    Spark only knows an aggregate's size after it has started shuffling the other side of the join.
    Measuring first avoids that shuffle. For larger lookups, rows are counted per key and hot keys are salted.
    """
    checkpointed = checkpoint(lookup)
    estimated_bytes = (
        checkpointed.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if estimated_bytes <= max_bytes:
        return df.join(broadcast(checkpointed), list(keys))
    key_counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    flagged_lookup = checkpointed.withColumn("_found", lit(True)).hint("merge")
    summary = checkpoint(key_counts.join(flagged_lookup, list(keys), "left")).hint(
        "merge"
    )
    return (
        join_summary(df, summary, keys, "_rows", rows_per_task)
        .filter("_found")
        .drop("_rows", "_found")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Add ``running_total`` and ``group_total`` of ``weight`` per non-null key.

    Rows are ordered by ``bucket``, then ``order_by``. To avoid sending a whole key to one task, running totals
    are computed within each bucket, and the per-key window sees only one sum per bucket. ``df`` is read twice.
    """
    bucketed = df.withColumn("_band", bucket)
    key_window = Window.partitionBy(*keys)
    bucket_sums = bucketed.groupBy(*keys, "_band").agg(F.sum(weight).alias("_sum"))
    offsets = bucket_sums.select(
        *keys,
        "_band",
        (F.sum("_sum").over(key_window.orderBy("_band")) - col("_sum")).alias(
            "_offset"
        ),
        F.sum("_sum").over(key_window).alias("group_total"),
    )
    bucket_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.join(offsets, [*keys, "_band"])
        .withColumn("running_total", col("_offset") + F.sum(weight).over(bucket_window))
        .drop("_band", "_offset")
    )
