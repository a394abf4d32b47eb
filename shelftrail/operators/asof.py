"""As-of (point-in-time) join: look up the latest fact at or before each probe row's timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    isnull,
    last,
    struct,
)

from shelftrail.functions.times import epoch_seconds, timestamp_ntz_literal
from shelftrail.operators.dedup import first_per_key
from shelftrail.session import checkpoint


def join_as_of(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bucket_seconds: int = 60,
) -> DataFrame:
    """Add a ``known`` struct with the latest fact for each probe's key at or before its timestamp, or null.

    Keys and timestamps must be non-null. Ties between facts with the same key and timestamp are
    broken by the remaining columns in ascending order.

    Probes and facts are unioned and sorted instead of range-joined. Each key is split into time buckets
    that are processed in parallel, and only each bucket's last fact goes through the per-key window.
    """
    value_cols = [name for name in facts.columns if name not in (*keys, time_col)]
    probes = checkpoint(probes)
    facts = checkpoint(_prune_facts(probes, facts, keys, time_col, value_cols))

    fact_structs = facts.select(
        *keys, time_col, struct(time_col, *value_cols).alias("_fact")
    )
    events = probes.unionByName(fact_structs, allowMissingColumns=True).withColumns(
        {
            "_is_probe": isnull("_fact"),
            "_bucket": floor(epoch_seconds(time_col) / bucket_seconds),
        }
    )
    bucket_keys = [*keys, "_bucket"]

    prior_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = (
        events.groupBy(*bucket_keys)
        .agg(F.max("_fact").alias("_last"), bool_or("_is_probe").alias("_probed"))
        .withColumn(
            "_carried", last("_last", ignorenulls=True).over(prior_buckets_window)
        )
        .filter("_probed")
        .select(*bucket_keys, "_carried")
    )

    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(time_col, "_is_probe")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        events.join(carried_forward, bucket_keys)
        .withColumn(
            "known",
            coalesce(last("_fact", ignorenulls=True).over(running_window), "_carried"),
        )
        .filter("_is_probe")
        .select(*probes.columns, "known")
    )


def _prune_facts(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Keep one fact per key and timestamp in the probes' time range, plus each key's latest as of its start.

    Probes usually cover a few days of a long history, so this avoids shuffling most of the facts.
    """
    min_time, max_time = probes.agg(
        F.min(time_col).cast("string"), F.max(time_col).cast("string")
    ).first()
    if min_time is None:
        return facts.limit(0)
    clamped = facts.filter(col(time_col) <= timestamp_ntz_literal(max_time)).withColumn(
        "_slot", greatest(time_col, timestamp_ntz_literal(min_time))
    )
    return first_per_key(clamped, [*keys, "_slot"], [desc(time_col), *value_cols]).drop(
        "_slot"
    )
