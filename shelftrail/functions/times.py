"""Helpers for UTC times stored as ``timestamp_ntz``. Results are independent of the session time zone."""

from __future__ import annotations

import datetime
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    hour,
    lit,
    minute,
    regexp_extract,
    second,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    to_date,
    trim,
    try_to_date,
    try_to_timestamp,
    unix_date,
    unix_micros,
    when,
    year,
)

# Sentinel for unparseable timestamps, and the formats used by feeds.
DEFAULT_TIMESTAMP = "2001-01-01 01:01:01"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
FILE_DATE_FORMAT = "yyyyMMdd"

SECONDS_PER_DAY = 86_400
_EPOCH = "1970-01-01 00:00:00"
_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# 1900-01-01 00:00:00 to 9999-12-31 23:59:59; epoch milliseconds fall outside this range.
_PLAUSIBLE_EPOCH_SECONDS = (-2_208_988_800, 253_402_300_799)


def timestamp_ntz_literal(value: str | datetime.date) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(str(value)).cast("timestamp_ntz")


def parse_timestamp(text: Column | str, time_format: str = TIME_FORMAT) -> Column:
    """Parse trimmed text with a Spark datetime pattern, returning null for a mismatch or an invalid time.

    Values with an offset or time zone are converted to UTC; all others are assumed to be UTC.
    """
    trimmed = trim(text)
    if time_format == TIME_FORMAT:
        return when(trimmed.rlike(_TIME_PATTERN), trimmed.try_cast("timestamp_ntz"))
    if not re.search("[VzOXxZ]", re.sub("'[^']*'", "", time_format)):
        trimmed = concat(trimmed, lit(" Z"))
        time_format = f"{time_format} X"
    instant = try_to_timestamp(trimmed, lit(time_format))
    utc_timestamp = timestamp_add(
        "MICROSECOND", unix_micros(instant), timestamp_ntz_literal(_EPOCH)
    )
    return when(year(utc_timestamp).between(1, 9999), utc_timestamp)


def repair_timestamp(
    text: Column | str,
    default: str = DEFAULT_TIMESTAMP,
    time_formats: Sequence[str] = (TIME_FORMAT,),
) -> Column:
    """Try :func:`parse_timestamp` with each format in order, falling back to the ``default`` sentinel."""
    return coalesce(
        *(parse_timestamp(text, time_format) for time_format in time_formats),
        timestamp_ntz_literal(default),
    )


def parse_date(text: Column | str, date_format: str = FILE_DATE_FORMAT) -> Column:
    """Parse trimmed text as a date, returning null if it is invalid."""
    return try_to_date(trim(text), date_format)


def parse_epoch(text: Column | str) -> Column:
    """Parse epoch seconds, truncating any fraction. Return null outside the years 1900 to 9999."""
    seconds = regexp_extract(trim(text), r"^(-?\d+)(?:\.\d+)?\z", 1).try_cast("bigint")
    return when(
        seconds.between(*_PLAUSIBLE_EPOCH_SECONDS),
        timestamp_add("SECOND", seconds, timestamp_ntz_literal(_EPOCH)),
    )


def midnight_seconds(time: Column | str) -> Column:
    """Return the epoch seconds at the start of the day for a timestamp or date."""
    return unix_date(to_date(time)).cast("bigint") * SECONDS_PER_DAY


def epoch_seconds(time: Column | str) -> Column:
    """Convert a timestamp to epoch seconds, rounding down even before 1970."""
    return midnight_seconds(time) + hour(time) * 3600 + minute(time) * 60 + second(time)


def as_instant(time: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the time-zone-aware ``timestamp`` type that watermarks require."""
    return timestamp_micros(
        timestamp_diff("MICROSECOND", timestamp_ntz_literal(_EPOCH), time)
    )


def as_file_date(time: Column | str) -> Column:
    """Format a timestamp as the date string used in feed file names."""
    return F.date_format(to_date(time), FILE_DATE_FORMAT)


def is_later_by(later: Column, earlier: Column, gap: datetime.timedelta) -> Column:
    """Check whether ``later`` is strictly more than ``gap`` after ``earlier``."""
    return later > earlier + expr(f"INTERVAL {int(gap.total_seconds())} SECONDS")
