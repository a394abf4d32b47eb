"""Rename, map, trim, fill and hash columns. Each operator is a single projection."""

from __future__ import annotations

import datetime
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnan, lit, trim, when
from pyspark.sql.types import DataType, DoubleType, FloatType, StructType

from shelftrail.functions.keys import surrogate_key
from shelftrail.functions.times import timestamp_ntz_literal


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots."""
    return col(quote_identifier(name))


def add_column_suffix(df: DataFrame, suffix: str, names: Iterable[str]) -> DataFrame:
    """Append ``suffix`` to the listed column names, ignoring missing columns."""
    to_rename = set(names)
    return df.toDF(
        *(name + suffix if name in to_rename else name for name in df.columns)
    )


def conform_columns(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Select, order and rename columns by ``{source: target}``. Missing source columns default to ''."""
    exprs = {
        target: column(source) if source in df.columns else lit("")
        for source, target in column_map.items()
    }
    return df.select([expr.alias(target) for target, expr in exprs.items()])


def snake_case(name: str, replace: Sequence[str] | None = None) -> str:
    """Convert a name to snake case ('itemUrl' to 'item_url') after an optional ``(old, new)`` replacement."""
    if replace is not None:
        if (
            isinstance(replace, str)
            or len(replace) != 2
            or not all(isinstance(part, str) for part in replace)
        ):
            raise ValueError(f"a replacement is one (old, new) pair, not {replace!r}")
        name = name.replace(*replace)
    return (name[:1] + re.sub("[A-Z]", r"_\g<0>", name[1:])).lower()


def snake_case_names(df: DataFrame, replace: Sequence[str] | None = None) -> DataFrame:
    """Rename every column with :func:`snake_case`."""
    return df.toDF(*(snake_case(name, replace) for name in df.columns))


def trim_text(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Cast the listed columns to string and trim surrounding spaces, ignoring missing columns."""
    return df.withColumns(
        {
            name: trim(column(name).cast("string"))
            for name in names
            if name in df.columns
        }
    )


def _get_nested_type(data_type: DataType, path: str) -> DataType | None:
    for name in path.split("."):
        if not isinstance(data_type, StructType) or name not in data_type.names:
            return None
        data_type = data_type[name].dataType
    return data_type


def fill_from(df: DataFrame, candidates: Mapping[str, Sequence[str]]) -> DataFrame:
    """Coalesce each target column with its candidates, taking the first value that is neither null nor NaN.

    Candidates may be dotted struct paths and are skipped if missing. If no value is valid, the
    last candidate's value is used as is.
    """
    if not isinstance(candidates, Mapping):
        raise TypeError("candidates must map each target column to a list of columns")

    def nan_to_null(path: str) -> Column:
        is_float = isinstance(
            _get_nested_type(df.schema, path), (FloatType, DoubleType)
        )
        return when(~isnan(path), col(path)) if is_float else col(path)

    fill_exprs = {}
    for target, paths in candidates.items():
        existing_paths = [
            path
            for path in (target, *paths)
            if _get_nested_type(df.schema, path) is not None
        ]
        if existing_paths:
            fill_exprs[target] = coalesce(
                *map(nan_to_null, existing_paths[:-1]), col(existing_paths[-1])
            )
    return df.withColumns(fill_exprs)


def add_hash_keys(
    df: DataFrame, keys: Mapping[str, Sequence[str]], first_only: bool = False
) -> DataFrame:
    """Add an MD5 surrogate key column for each ``{key: columns}`` entry.

    ``first_only`` reproduces legacy stored keys, which hash only the first listed column.
    """
    if not all(keys.values()):
        raise ValueError("every key needs at least one column")
    return df.withColumns(
        {
            key: surrogate_key(*map(column, names[:1] if first_only else names))
            for key, names in keys.items()
        }
    )


def with_load_time(df: DataFrame, name: str = "last_updated") -> DataFrame:
    """Add the current UTC time as a literal, so it does not change when ``df`` is recomputed."""
    return df.withColumn(
        name,
        timestamp_ntz_literal(datetime.datetime.now(datetime.UTC).replace(tzinfo=None)),
    )


def with_lineage(df: DataFrame) -> DataFrame:
    """Add the source ``file_path`` and a ``last_updated`` load time to a DataFrame read from files."""
    return with_load_time(df.withColumn("file_path", col("_metadata.file_path")))
