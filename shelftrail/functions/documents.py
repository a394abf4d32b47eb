"""Strict JSON parsing.

Spark's built-in parser is permissive: it accepts single quotes, ignores content after the first value
and returns partial results for truncated documents. A corrupt download must not be mistaken for a
valid but shorter one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    schema_of_variant,
    size,
    substring_index,
    when,
)

from shelftrail.functions.reuse import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_document(text: Column | str, data_type: str) -> Column:
    """Parse text as ``data_type``, returning null unless it is exactly one JSON value of that type.

    The text is wrapped in an envelope whose trailing sentinel field is only reached after a complete value.
    """
    envelope = concat(lit('{"values":['), text, lit('],"reached_the_end":true}'))
    parsed = from_json(
        envelope,
        f"values array<{data_type}>, reached_the_end boolean, damage string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_value(result: Column) -> Column:
        is_valid = (
            result["reached_the_end"]
            & result["damage"].isNull()
            & (size(result["values"]) == 1)
        )
        return when(is_valid, get(result["values"], 0))

    return evaluate_once(parsed, extract_single_value)


def parse_object_array(text: Column | str, element_type: str) -> Column:
    """Parse a JSON array of objects, returning null for any other input."""
    elements = parse_document(text, f"array<{element_type}>")
    return evaluate_once(elements, lambda array: when(forall(array, isnotnull), array))


def parse_records(text: Column | str, fields: Iterable[str]) -> Column:
    """Like :func:`parse_object_array`, but read ``fields`` as strings and preserve number formatting."""
    field_names = list(fields)
    # Spark would render 12.50 as 12.5, so quote any numbers it would reformat before parsing.
    key_pattern = "|".join(map(re.escape, field_names))
    lossy_number_pattern = rf'("(?:{key_pattern})"\s*:\s*)(-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0)'
    quoted_json = regexp_replace(text, lossy_number_pattern, '$1"$2"')
    return parse_object_array(
        quoted_json,
        "struct<" + ",".join(f"`{name}`:string" for name in field_names) + ">",
    )


def from_json_text(text: Column, data_type: str) -> Column:
    """Convert a field from :func:`parse_records` to ``data_type``, returning null on a type mismatch."""
    if data_type.startswith(("struct", "array", "map")):
        return from_json(text, data_type)
    return text if data_type == "string" else text.try_cast(data_type)


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, object, array or null."""
    variant_type = substring_index(
        coalesce(schema_of_variant(value), lit("VOID")), "<", 1
    )
    is_json_type_name = variant_type.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY")
    return (
        when(is_json_type_name, lower(variant_type))
        .when(variant_type == "VOID", "null")
        .otherwise("number")
    )
