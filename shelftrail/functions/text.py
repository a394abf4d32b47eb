"""Normalize URLs, category paths, product names and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    sort_array,
    split,
    split_part,
    substring_index,
    trim,
)


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def strip_whitespace(text: Column | str) -> Column:
    """Trim all ASCII whitespace, unlike ``F.trim``, which only removes spaces."""
    return btrim(text, lit(" \t\n\f\r"))


def product_url(url: Column | str) -> Column:
    """Trim and lowercase a URL for use as a product key."""
    return lower(trim(url))


def without_trailing_slash(url: Column | str) -> Column:
    """Trim a URL and remove at most one trailing '/'."""
    return regexp_replace(trim(url), r"/\z", "")


def top_category(path: Column | str) -> Column:
    """Return the trimmed first level of a category path, or '' if the path is null."""
    return coalesce(trim(substring_index(path, "/", 1)), lit(""))


def category_level(path: Column | str, level: int) -> Column:
    """Return the given 1-based level of a category path, or '' if it is out of range."""
    return split_part(path, lit("/"), lit(level))


def category_pieces(path: Column | str) -> Column:
    """Split a category path into its trimmed, non-empty levels."""
    return array_remove(split(trim(path), " */ *"), "")


def split_words(text: Column | str) -> Column:
    """Split text on spaces into lowercase words, preserving order."""
    return array_remove(split(lower(text), " "), "")


def word_set(name: Column | str) -> Column:
    """Return the distinct lowercase ASCII alphanumeric tokens, sorted."""
    return sort_array(
        array_distinct(split_words(regexp_replace(name, "[^A-Za-z0-9]+", " ")))
    )


def file_date(file_name: Column | str) -> Column:
    """Extract the date prefix from ``yyyymmdd-NNN.json``. Names without '-' are returned unchanged."""
    return substring_index(file_name, "-", 1)
