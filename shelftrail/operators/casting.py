"""Cast columns to the types specified in a configuration."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import NumericType, StringType

from shelftrail.functions.numbers import parse_double, parse_int
from shelftrail.functions.times import (
    FILE_DATE_FORMAT,
    parse_date,
    parse_epoch,
    parse_timestamp,
)
from shelftrail.operators.columns import column


def cast_columns(
    df: DataFrame,
    columns_by_type: Mapping[str, Iterable[str]],
    date_format: str = FILE_DATE_FORMAT,
) -> DataFrame:
    """Cast columns using a ``{type: columns}`` mapping. Supports int, double, date, timestamp and epoch.

    Unparseable values become null. Missing columns and unknown types are ignored, so one
    configuration works across feed versions. An epoch column becomes a UTC timestamp string, and
    a ``<name>_date`` column is added.
    """
    cast_exprs: dict[str, Column] = {}
    for target_type, names in columns_by_type.items():
        for name in names:
            if name in df.columns:
                cast_exprs.update(
                    _build_cast_expressions(df, name, target_type, date_format)
                )
    return df.withColumns(cast_exprs)


def _build_cast_expressions(
    df: DataFrame, name: str, target_type: str, date_format: str
) -> dict[str, Column]:
    value = column(name)
    is_string = isinstance(df.schema[name].dataType, StringType)
    is_numeric = isinstance(df.schema[name].dataType, NumericType)
    string_value = (value.try_cast("bigint") if is_numeric else value).cast("string")
    match target_type:
        case "int":
            return {name: parse_int(value) if is_string else value.try_cast("int")}
        case "double":
            return {
                name: parse_double(value) if is_string else value.try_cast("double")
            }
        case "date":
            return {
                name: (
                    parse_date(string_value, date_format)
                    if is_string or is_numeric
                    else value.cast("date")
                )
            }
        case "timestamp" if is_numeric:
            return {name: parse_epoch(string_value)}
        case "timestamp":
            return {
                name: (
                    parse_timestamp(value) if is_string else value.cast("timestamp_ntz")
                )
            }
        case "epoch":
            timestamp = parse_epoch(string_value)
            return {
                name: timestamp.cast("string"),
                f"{name}_date": timestamp.cast("date"),
            }
    return {}
