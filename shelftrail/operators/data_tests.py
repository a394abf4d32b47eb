"""Declarative data tests: not-null, unique and relationships."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from shelftrail.operators.columns import quote_identifier
from shelftrail.operators.incremental import filter_new_rows

NOT_NULL = "not_null"
UNIQUE = "unique"
RELATIONSHIPS = "relationships"


class Rule(NamedTuple):
    """A data test on a single column. Relationships tests also specify a ``(table, column)`` parent."""

    table: str
    column: str
    test: str
    parent: tuple[str, str] | None = None


class DataTestsFailed(Exception):
    """Raised when at least one rule in a test report failed."""


def run_rules(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its number of ``failures`` and whether it ``passed``.

    Failures are null rows, distinct duplicated values, or orphan rows. A rule on a missing column
    fails with a null failure count and does not stop the others. Each table is scanned once
    regardless of how many rules it has, and its values are pre-aggregated before the shuffle.
    """
    for rule in rules:
        if rule.test not in (NOT_NULL, UNIQUE, RELATIONSHIPS) or (
            rule.test == RELATIONSHIPS
        ) != bool(rule.parent):
            raise ValueError(f"malformed rule {rule}")

    def column_exists(table: str, column: str) -> bool:
        return table in tables and column in tables[table].columns

    runnable_rules = {
        rule_id: rule
        for rule_id, rule in enumerate(rules)
        if column_exists(rule.table, rule.column)
        and (not rule.parent or column_exists(*rule.parent))
    }
    rule_metadata = {
        "rule": pa.array(range(len(rules)), pa.int32()),
        "table_name": pa.array([rule.table for rule in rules], pa.string()),
        "column_name": pa.array([rule.column for rule in rules], pa.string()),
        "test": pa.array([rule.test for rule in rules], pa.string()),
    }
    report = next(iter(tables.values())).sparkSession.createDataFrame(
        pa.table(rule_metadata)
    )
    if runnable_rules:
        failures = when(col("rule").isin(*runnable_rules), coalesce("failures", lit(0)))
        report = report.join(
            _count_failures(tables, runnable_rules), "rule", "left"
        ).withColumn("failures", failures)
    else:
        report = report.withColumn("failures", lit(None).cast("bigint"))
    return report.drop("rule").withColumn("passed", col("failures").eqNullSafe(0))


def _count_failures(
    tables: Mapping[str, DataFrame], rules: Mapping[int, Rule]
) -> DataFrame:
    """Count ``failures`` per ``rule`` id. Rules with no values to count may be missing from the result."""
    value_dfs = []
    for name, table in tables.items():
        table_rules = [
            (rule_id, rule) for rule_id, rule in rules.items() if rule.table == name
        ]
        referencing_rules = [
            (rule_id, rule)
            for rule_id, rule in rules.items()
            if rule.parent and rule.parent[0] == name
        ]
        value_exprs = [
            _rule_value(rule_id, rule.column, of_nulls=rule.test == NOT_NULL)
            for rule_id, rule in table_rules
        ]
        value_exprs += [
            _rule_value(rule_id, rule.parent[1], is_parent=True)
            for rule_id, rule in referencing_rules
        ]
        if value_exprs:
            value_dfs.append(table.select(inline(array(*value_exprs))))

    value_counts = (
        reduce(DataFrame.unionByName, value_dfs)
        .filter(isnotnull("rule"))
        .groupBy("rule", "value")
        .agg(count("*").alias("rows"), bool_or("is_parent").alias("has_parent"))
    )
    is_uniqueness_rule = col("rule").isin(
        [rule_id for rule_id, rule in rules.items() if rule.test == UNIQUE]
    )
    failures = when(is_uniqueness_rule, (col("rows") > 1).cast("bigint")).when(
        ~col("has_parent"), col("rows")
    )
    return value_counts.groupBy("rule").agg(F.sum(failures).alias("failures"))


def _rule_value(
    rule_id: int, column: str, of_nulls: bool = False, is_parent: bool = False
) -> Column:
    """Return a ``(rule, value, is_parent)`` struct if the value's nullness matches ``of_nulls``, otherwise null."""
    return expr(
        f"IF(isnull({quote_identifier(column)}) = {of_nulls}, "
        f"struct({rule_id} AS rule, string({quote_identifier(column)}) AS value, {is_parent} AS is_parent), NULL)"
    )


def assert_tests_passed(report: DataFrame) -> None:
    """Raise :class:`DataTestsFailed` listing the failed rules in ``report``, if there are any."""
    failed_rules = (
        report.filter(~col("passed"))
        .orderBy("table_name", "column_name", "test")
        .collect()
    )
    if failed_rules:
        raise DataTestsFailed(
            "; ".join(
                f"{r.table_name}.{r.column_name} {r.test}: {r.failures}"
                for r in failed_rules
            )
        )


def null_counts(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Return ``row_count`` and the null count (``failures``) per ``group_cols`` group and ``column_name``."""
    null_count_exprs = [
        struct(
            lit(name).alias("column_name"),
            count_if(col(name).isNull()).alias("failures"),
        )
        for name in columns
    ]
    group_counts = df.groupBy(*group_cols).agg(
        count("*").alias("row_count"), array(*null_count_exprs).alias("_nulls")
    )
    return group_counts.select(*group_cols, "row_count", inline("_nulls"))


def find_orphans(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Return each non-null child value with no parent (``orphan``) and its ``row_count``. Inputs have one column."""
    child_counts = (
        children.toDF("orphan")
        .dropna()
        .groupBy("orphan")
        .agg(count("*").alias("row_count"))
    )
    return filter_new_rows(child_counts, parents.toDF("orphan").distinct(), "orphan")
