"""Backfill the fact table month by month, so that an interruption loses at most one month of work."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, last_day, to_date, trunc

from shelftrail.operators.days import today
from shelftrail.plans.marts.facts import (
    latest_prices,
    select_mart_rows,
    filter_with_dimension_keys,
)
from shelftrail.plans.marts.store import Mart
from shelftrail.session import get_checkpoint_dir
from shelftrail.shops import Shop
from shelftrail.sources import files
from shelftrail.sources.parquet import overwrite_and_read


class BackfillProgress:
    """Track completed backfill months with one marker file per month, stored alongside the mart's tables."""

    def __init__(self, mart: Mart) -> None:
        self.spark = mart.spark
        self.folder = f"{mart.folder}/backfilled_months"

    def is_done(self, month: datetime.date) -> bool:
        """Return whether the month has been fully loaded."""
        return files.exists(self.spark, f"{self.folder}/{month:%Y-%m}")

    def record(self, month: datetime.date) -> None:
        """Mark the month as fully loaded."""
        files.touch(self.spark, f"{self.folder}/{month:%Y-%m}")


def month_ends(observations: DataFrame) -> list[datetime.date]:
    """Return the last day of each month that has an observation with a non-null URL and price, oldest first."""
    valid_rows = observations.dropna(subset=["item_url", "price"])
    months = valid_rows.select(last_day(to_date("created_at"))).distinct()
    return sorted(month_end for (month_end,) in months.collect())


def backfill(
    mart: Mart,
    observations: DataFrame,
    shop: Shop,
    progress: BackfillProgress | None = None,
    grain: str = "day",
    redo: bool = False,
) -> list[datetime.date]:
    """Load the pending months, oldest first, and return their start dates.

    A month is marked complete only after its facts are written. If the job fails in between, the month
    is reloaded and the mart skips existing rows. For the same reason ``redo``, which also reprocesses
    completed months, inserts only new keys. A month that has not ended yet is never marked complete.
    Pending rows are staged in one pass, partitioned by month, so each load reads only its own partition.
    """
    progress = progress or BackfillProgress(mart)
    pending = [
        (end.replace(day=1), end)
        for end in month_ends(observations)
        if redo or not progress.is_done(end)
    ]
    if not pending:
        return []
    month = trunc(to_date("created_at"), "month")
    rows = (
        select_mart_rows(observations, shop)
        .dropna(subset="price")
        .withColumn("month", month)
    )
    with files.temporary_folder(
        mart.spark, get_checkpoint_dir(mart.spark), "backfill"
    ) as temp_dir:
        staged = overwrite_and_read(
            rows.filter(col("month").isin([start for start, _ in pending])),
            f"{temp_dir}/rows",
            ["month"],
        )
        mart.load_dimensions(staged)
        for start, end in pending:
            mart.load_facts(
                filter_with_dimension_keys(
                    latest_prices(staged.filter(col("month") == start), grain)
                ),
                start,
                end,
            )
            if end < today():
                progress.record(start)
    return [start for start, _ in pending]
