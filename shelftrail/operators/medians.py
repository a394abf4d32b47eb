"""Exact integer medians. For even counts, the lower median is used."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    isnotnull,
    shiftright,
    size,
    sort_array,
)

from shelftrail.operators.skew import with_running_total
from shelftrail.session import checkpoint

# Splitting 32-bit values into 65536 buckets of 65536 values bounds both running-total windows.
_BAND_BITS = 16


def array_median(values: Column) -> Column:
    """Return the median of an array of non-null values, or null if it is empty."""
    return get(sort_array(values), shiftright(size(values) - 1, 1))


def small_group_median(value: Column | str) -> Column:
    """Return a median aggregate for small, bounded groups, such as one product's days in a month."""
    return array_median(collect_list(value))


def histogram(
    df: DataFrame, keys: Sequence[str], value_column: str, weight: str | None = None
) -> DataFrame:
    """Return the ``frequency`` of each non-null value per key, optionally weighted by the ``weight`` column.

    Rows are partially aggregated before the shuffle, and the result is checkpointed for reuse.
    """
    frequency = F.sum(weight) if weight else count("*")
    return checkpoint(
        df.filter(isnotnull(value_column))
        .groupBy(*keys, value_column)
        .agg(frequency.alias("frequency"))
    )


def histogram_median(
    histogram_df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return ``median`` and ``count`` per non-null key from a :func:`histogram` of an int column."""
    frequency = col("frequency")
    running_total = col("running_total")
    totals = with_running_total(
        histogram_df,
        keys,
        shiftright(value_column, _BAND_BITS),
        [value_column],
        frequency,
    )
    median_rank = shiftright(col("group_total") + 1, 1)
    return totals.filter(
        median_rank.between(running_total - frequency + 1, running_total)
    ).select(
        *keys, col(value_column).alias("median"), col("group_total").alias("count")
    )


def median_by_key(
    df: DataFrame, keys: Sequence[str], value_column: str, weight: str | None = None
) -> DataFrame:
    """Return ``median`` and ``count`` of an int column per non-null key, for groups of any size."""
    return histogram_median(
        histogram(df, keys, value_column, weight), keys, value_column
    )
