"""Parse numbers from scraped shop text. Unparseable input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring_index,
    trim,
    when,
)

from shelftrail.functions.reuse import evaluate_once

# Characters to strip from a displayed price, and patterns to extract it with or without decimals.
_PRICE_NOISE = r"[^\d|.]+"
_DECIMAL_PRICE = r"^\d*\.?\d{0,2}"
_WHOLE_PRICE = r"^\d*"

_NUMBER = r"^[+-]?(?:\d++\.?\d*+|\.\d++)\z"
_PACK_SIZE = r"^(?:\d{1,6}x)?\d{1,6}(?:\.\d{1,3})?(g|kg|ml|l|pcs)\z"

PACK_UNITS = ("g", "ml", "pcs")
SIZE_IN_NAME = r"(?i)\b(?:\d++ ?x ?)?\d++(?:\.\d++)? ?(?:g|kg|ml|l|pcs)\b"


def price_text(printed: Column | str, decimals: bool = True) -> Column:
    """Extract a displayed price as a numeric string: 'LUM 1,299.50' -> '1299.50', 'n/a' -> ''."""
    digits = regexp_replace(printed, _PRICE_NOISE, "")
    return regexp_extract(digits, _DECIMAL_PRICE if decimals else _WHOLE_PRICE, 0)


def parse_double(text: Column | str) -> Column:
    """Parse a plain decimal number as a double. Exponents, 'NaN' and suffixes return null."""
    trimmed = trim(text)
    return when(trimmed.rlike(_NUMBER), trimmed.try_cast("double"))


def parse_int(text: Column | str) -> Column:
    """Parse a plain decimal number as an int, truncating toward zero. Return null on 32-bit overflow."""
    trimmed = trim(text)
    int_part = substring_index(trimmed, ".", 1)
    return when(
        trimmed.rlike(_NUMBER),
        when(int_part.isin("", "+", "-"), 0).otherwise(int_part.try_cast("int")),
    )


def parse_feed_price(text: Column | str) -> Column:
    """Parse a feed price as whole currency units (up to nine digits), truncating any fraction."""
    return regexp_extract(trim(text), r"^(\d{1,9})(?:\.\d*)?\z", 1).try_cast("int")


def parse_decimal_feed_price(text: Column | str) -> Column:
    """Like :func:`parse_feed_price`, but round to two decimal places."""
    return regexp_extract(trim(text), r"^\d{1,9}(?:\.\d*)?\z", 0).try_cast(
        "decimal(12, 2)"
    )


def _extract_grouped_int(text: Column | str, pattern: str) -> Column:
    digits = regexp_extract(replace(text, lit(",")), pattern, 1)
    return when(length(digits) <= 9, digits.try_cast("int"))


def extract_first_amount(text: Column | str) -> Column:
    """Extract the first integer: 'LUM 1,499 - LUM 1,600' -> 1499."""
    return _extract_grouped_int(text, r"(\d+)")


def bracketed_count(text: Column | str) -> Column:
    """The first whole number in brackets: '4.3 out of 5(1,204)' gives 1204."""
    return _extract_grouped_int(text, r"\((\d+)\)")


def extract_leading_number(text: Column | str) -> Column:
    """Extract the number at the start of the text: '4.3 out of 5' -> 4.3."""
    return regexp_extract(trim(text), r"^\d+(?:\.\d+)?", 0).try_cast("double")


def percentage(text: Column | str) -> Column:
    """Extract the first number directly before a '%', ignoring its sign: '-13%' -> 13."""
    return regexp_extract(text, r"(?<!\d)(\d++(?:\.\d++)?)%", 1).try_cast("double")


def parse_pack_size(text: Column | str) -> Column:
    """Parse a size such as '2 x 1.5 L' into ``struct<quantity, unit>``, as an exact decimal in g, ml or pcs.

    Case and spaces are ignored. Unrecognized values, such as 'Each', return null.
    """

    def build_size_struct(normalized: Column) -> Column:
        unit = regexp_extract(normalized, _PACK_SIZE, 1)
        factors = btrim(normalized, unit)
        pack_count = when(
            normalized.contains("x"),
            substring_index(normalized, "x", 1).cast("decimal(6)"),
        ).otherwise(1)
        quantity_per_pack = substring_index(factors, "x", -1).cast("decimal(9,3)")
        quantity = (
            pack_count
            * quantity_per_pack
            * when(unit.isin("kg", "l"), 1000).otherwise(1)
        )
        base_unit = (
            when(normalized.endswith("g"), "g")
            .when(normalized.endswith("l"), "ml")
            .otherwise("pcs")
        )
        return when(
            normalized.rlike(_PACK_SIZE),
            struct(quantity.alias("quantity"), base_unit.alias("unit")),
        )

    return evaluate_once(replace(lower(text), lit(" ")), build_size_struct)


def size_in_name(name: Column | str) -> Column:
    """Extract the first pack size from a product name, or '' if there is none."""
    return regexp_extract(name, SIZE_IN_NAME, 0)
