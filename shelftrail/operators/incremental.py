"""Filter incremental loads to rows whose keys have not been loaded yet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, bool_or, col, explode, lit, when

NULL_RULES = ("strict", "skip_nulls", "keep_nulls")


def filter_new_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return ``source`` rows whose key is not in ``target``. Null keys on either side are ignored."""
    # Spark would push an anti join below the source's deduplication, where it would process
    # every duplicate of a hot key. An outer join is not pushed down.
    loaded_key = col("_loaded_key")
    joined = source.join(
        target.select(key).toDF("_loaded_key"), col(key) == loaded_key, "left"
    )
    return joined.filter(~col(key).eqNullSafe(loaded_key)).drop("_loaded_key")


def filter_new_rows_by_null_rule(
    source: DataFrame, target: DataFrame, key: str, rules: Sequence[str] = NULL_RULES
) -> DataFrame:
    """Return each ``source`` row once per null-handling ``rule`` that it passes.

    'skip_nulls' keeps non-null keys that are not in ``target``; 'keep_nulls' also keeps null keys.
    'strict' follows SQL's NOT IN: all rows pass if ``target`` is empty, and none if it has a null key.
    Spark would broadcast the whole target table for NOT IN; this uses one regular join instead.
    """
    if unknown := set(rules) - set(NULL_RULES):
        raise ValueError(
            f"unknown null rules {sorted(unknown)}; choose from {NULL_RULES}"
        )
    loaded_keys = target.select(key, lit(True).alias("_loaded")).distinct()
    target_has_null = target.agg(bool_or(col(key).isNull())).scalar()
    joined = source.join(loaded_keys, key, "left").withColumn(
        "_holds_null", target_has_null
    )

    is_new = col("_loaded").isNull()
    is_new_key = is_new & col(key).isNotNull()
    target_is_empty = col("_holds_null").isNull()
    predicates = {
        "strict": target_is_empty | (is_new_key & ~col("_holds_null")),
        "skip_nulls": is_new_key,
        "keep_nulls": is_new,
    }
    passed_rules = array_compact(
        array(*(when(predicates[rule], rule) for rule in rules))
    )
    return joined.select(explode(passed_rules).alias("rule"), *source.columns)
