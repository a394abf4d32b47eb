"""Avoid recomputing expensive column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, get, transform


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once where Spark would recompute it for each reference."""
    return get(transform(array(value), func), 0)
