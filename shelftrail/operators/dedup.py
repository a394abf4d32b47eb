"""Deduplicate rows and select the latest records per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from shelftrail.operators.columns import column
from shelftrail.operators.skew import ROWS_PER_TASK, HotKeys


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Column names in ``order_by`` sort ascending, nulls last.

    Spark plans this as a group limit on both sides of the shuffle. Each input task emits at most
    one row per key, so hot keys do not skew the shuffle.
    """
    sort_exprs = [
        column(expr).asc_nulls_last() if isinstance(expr, str) else expr
        for expr in order_by
    ]
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_exprs))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], tiebreakers: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the latest row per key by ``created_at``, ordering equal timestamps by ``tiebreakers``."""
    return first_per_key(df, keys, [desc("created_at"), *tiebreakers])


def latest_state_per_key(
    df: DataFrame, keys: Sequence[str], state_columns: Sequence[str]
) -> DataFrame:
    """Return each key's ``state_columns`` at its latest ``created_at``, taking the smallest state on ties.

    Product attributes rarely change, so pre-aggregating identical states leaves few rows to sort.
    """
    last_seen = df.groupBy(*keys, *state_columns).agg(
        F.max("created_at").alias("created_at")
    )
    return latest_per_key(last_seen, keys, state_columns).drop("created_at")


def filter_to_max_date(
    df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return all rows at each key's max date. Null key values are treated as ''; null dates are dropped.

    Each input task drops its locally superseded rows before the shuffle.
    Ties are unbounded, so hot keys are filtered to their max date during the scan and salted.
    """
    key_exprs = {
        f"_key_{name}": coalesce(column(name).cast("string"), lit("")) for name in keys
    }
    date = column(date_column)
    partition_keys = list(key_exprs)
    keyed = df.filter(date.isNotNull()).withColumns(key_exprs)
    key_stats = keyed.groupBy(*partition_keys).agg(
        F.max(date).alias("_newest"), count("*").alias("_rows")
    )
    if hot_keys := HotKeys(
        key_stats, partition_keys, "_rows", ["_newest"], rows_per_task
    ):
        keyed = hot_keys.salted(keyed).filter(date == coalesce("_newest", date))
        partition_keys = [*partition_keys, "_salt"]
    rank = F.rank().over(Window.partitionBy(*partition_keys).orderBy(date.desc()))
    return (
        keyed.withColumn("_place", rank)
        .filter(col("_place") == 1)
        .select(*map(column, df.columns))
    )


def latest_records(df: DataFrame, keys: Sequence[str], date_column: str) -> DataFrame:
    """Return the rows of :func:`filter_to_max_date` with exact duplicates removed."""
    return filter_to_max_date(df, keys, date_column).distinct()


def deduplicate_reloads(df: DataFrame, load_column: str) -> DataFrame:
    """Deduplicate on all columns except ``load_column``, adding a ``copies`` count and the earliest load."""
    dedup_columns = [column(name) for name in df.columns if name != load_column]
    return df.groupBy(*dedup_columns).agg(
        count("*").alias("copies"), F.min(load_column).alias(f"first_{load_column}")
    )
