"""Hash keys that are deterministic across runs and engines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5


def surrogate_key(*cols: Column) -> Column:
    """Return the MD5 of the columns as strings joined by '-'. Nulls become '', so the key is never null."""
    return md5(concat_ws("-", *(coalesce(col.cast("string"), lit("")) for col in cols)))
