"""Date utilities: relative date ranges such as ``2_weeks_ago``, date spines and gap filling."""

from __future__ import annotations

import calendar
import datetime
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from shelftrail.functions.times import timestamp_ntz_literal

_NAMED_DAYS = {"today": "0_days_ago", "yesterday": "1_day_ago"}
_PHRASE = re.compile(r"([0-9]+)_(day|week|month|year)s?_ago")
_UNIT_AS_MONTHS_AND_DAYS = {
    "day": (0, 1),
    "week": (0, 7),
    "month": (1, 0),
    "year": (12, 0),
}


def today() -> datetime.date:
    """Return the current date in UTC."""
    return datetime.datetime.now(datetime.UTC).date()


def resolve_relative_date(
    expression: str, reference_date: datetime.date | None = None
) -> datetime.date:
    """Resolve a relative date expression against ``reference_date`` (today by default).

    The day of month is clamped to the last day of the target month.
    """
    parsed = _PHRASE.fullmatch(_NAMED_DAYS.get(expression, expression))
    if not parsed:
        raise ValueError(
            f"unknown date phrase {expression!r}; write today, yesterday or one like 3_weeks_ago"
        )
    reference_date = reference_date or today()
    months, days = (
        int(parsed[1]) * multiplier
        for multiplier in _UNIT_AS_MONTHS_AND_DAYS[parsed[2]]
    )
    year, month_index = divmod(
        reference_date.year * 12 + reference_date.month - 1 - months, 12
    )
    last_day = calendar.monthrange(year, month_index + 1)[1]
    return datetime.date(
        year, month_index + 1, min(reference_date.day, last_day)
    ) - datetime.timedelta(days)


def within_days(
    time_column: str, start_date: datetime.date, end_date: datetime.date
) -> Column:
    """Return a predicate matching timestamps from ``start_date`` to ``end_date``, inclusive."""
    return col(time_column).between(
        timestamp_ntz_literal(start_date),
        timestamp_ntz_literal(datetime.datetime.combine(end_date, datetime.time.max)),
    )


def select_relative_range(
    df: DataFrame,
    time_column: str,
    start: str,
    end: str,
    reference_date: datetime.date | None = None,
) -> DataFrame:
    """Filter to rows between the relative dates ``start`` and ``end``, inclusive."""
    return df.filter(
        within_days(
            time_column,
            resolve_relative_date(start, reference_date),
            resolve_relative_date(end, reference_date),
        )
    )


def date_spine(
    spark: SparkSession, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Return one ``day`` row per date in the inclusive range; empty if ``end_date`` precedes ``start_date``."""
    offsets = spark.range(0, max((end_date - start_date).days + 1, 0), numPartitions=1)
    return offsets.select(date_add(lit(start_date), col("id").cast("int")).alias("day"))


def fill_gaps(
    counts: DataFrame, keys: Sequence[str], day_column: str, step: int = 1
) -> DataFrame:
    """Zero-fill missing periods of ``step`` days between each key's first and last period.

    ``counts`` must have one row per key and period, so the date range bounds each window partition.
    """
    day = col(day_column)
    next_day = lead(day).over(Window.partitionBy(*keys).orderBy(day))
    spans = counts.withColumn("_until", coalesce(date_sub(next_day, step), day))
    offsets = explode(sequence(lit(0), datediff("_until", day), lit(step)))
    metric_columns = [
        name for name in counts.columns if name not in (*keys, day_column)
    ]
    return spans.withColumn("_offset", offsets).select(
        *keys,
        date_add(day, "_offset").alias(day_column),
        *(
            when(col("_offset") == 0, col(name)).otherwise(0).alias(name)
            for name in metric_columns
        ),
    )
