"""Star schema storage and data quality tests."""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelftrail.operators.data_tests import (
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    Rule,
    run_rules,
)
from shelftrail.plans.marts.dimensions import (
    CALENDAR_END,
    brand_dimension,
    calendar_dimension,
    category_dimension,
)
from shelftrail.plans.marts.facts import FACT_KEY
from shelftrail.session import run_concurrently
from shelftrail.sources.insert_only import DayRange, InsertOnlyTable
from shelftrail.sources.parquet import register_table, overwrite_and_read

log = logging.getLogger(__name__)

FACT_COLUMNS = """
    dateid_url_hash string, date_id bigint, url_hash string, price int, brand_hash string, category_hash string
"""
_BRAND_COLUMNS = "brand_hash string, brand string"
_CATEGORY_COLUMNS = """
    category_hash string, category string,
    category_1 string, category_2 string, category_3 string, category_4 string, category_5 string
"""

# Data quality rules that every mart must pass.
RULES = (
    Rule("fact", "date_id", NOT_NULL),
    Rule("fact", "date_id", RELATIONSHIPS, ("dim_dates", "date_id")),
    Rule("fact", "url_hash", NOT_NULL),
    Rule("fact", "dateid_url_hash", NOT_NULL),
    Rule("fact", "dateid_url_hash", UNIQUE),
    Rule("fact", "brand_hash", NOT_NULL),
    Rule("fact", "brand_hash", RELATIONSHIPS, ("dim_brands", "brand_hash")),
    Rule("fact", "category_hash", NOT_NULL),
    Rule("fact", "category_hash", RELATIONSHIPS, ("dim_categories", "category_hash")),
    Rule("dim_brands", "brand_hash", NOT_NULL),
    Rule("dim_brands", "brand_hash", UNIQUE),
    Rule("dim_brands", "brand", NOT_NULL),
    Rule("dim_brands", "brand", UNIQUE),
    Rule("dim_categories", "category_hash", NOT_NULL),
    Rule("dim_categories", "category_hash", UNIQUE),
    Rule("dim_categories", "category", NOT_NULL),
    Rule("dim_categories", "category", UNIQUE),
)

# A stored fact's date_id may have second granularity, so day is used as the foreign key to dim_dates.
STORED_RULES = tuple(
    (
        Rule("fact", "day", RELATIONSHIPS, ("dim_dates", "date_value"))
        if rule.parent == ("dim_dates", "date_id")
        else rule
    )
    for rule in RULES
)


class Mart:
    """A shop's star schema: insert-only Parquet tables in one directory, with the fact table partitioned by day.

    Loaded rows are immutable and loads are idempotent: rerunning a complete or partial load creates
    no duplicates. ``run_no`` identifies the run that inserted a row.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        calendar_end: datetime.date = CALENDAR_END,
    ) -> None:
        self.spark = spark
        self.folder = base_path
        self.calendar_end = calendar_end
        self.fact = InsertOnlyTable(
            spark,
            f"{base_path}/fact",
            f"{FACT_COLUMNS}, run_no int, day date",
            FACT_KEY,
        )
        self.brands = InsertOnlyTable(
            spark,
            f"{base_path}/dim_brands",
            f"{_BRAND_COLUMNS}, run_no int",
            "brand_hash",
        )
        self.categories = InsertOnlyTable(
            spark,
            f"{base_path}/dim_categories",
            f"{_CATEGORY_COLUMNS}, run_no int",
            "category_hash",
        )

    def load_brands(self, df: DataFrame, run_no: int | None = None) -> None:
        """Insert new brands from normalised observations. Nulls are skipped, but '' counts as a brand."""
        self.brands.insert_unseen(_with_run_no(brand_dimension(df), run_no))

    def load_categories(self, df: DataFrame, run_no: int | None = None) -> None:
        """Insert new category paths from normalised observations."""
        self.categories.insert_unseen(_with_run_no(category_dimension(df), run_no))

    def load_dimensions(self, df: DataFrame, run_no: int | None = None) -> None:
        """Insert new brands and categories. Call this before loading facts to preserve referential integrity."""
        run_concurrently(
            self.spark,
            lambda: self.load_brands(df, run_no),
            lambda: self.load_categories(df, run_no),
        )

    def load_facts(
        self,
        facts: DataFrame,
        start_date: datetime.date,
        end_date: datetime.date,
        run_no: int | None = None,
    ) -> None:
        """Insert new facts from ``start_date`` to ``end_date``, reading existing keys only from those partitions."""
        self.fact.insert_unseen(_with_run_no(facts, run_no), (start_date, end_date))
        log.info("%s holds the facts from %s to %s", self.folder, start_date, end_date)

    def write_calendar(self) -> DataFrame:
        """Write the calendar dimension and return it."""
        return overwrite_and_read(
            calendar_dimension(self.spark, last=self.calendar_end),
            f"{self.folder}/dim_dates",
        )

    def register(self, prefix: str) -> None:
        """Register or refresh the ``<prefix>_fact``, ``<prefix>_dim_brands`` and ``<prefix>_dim_categories`` tables."""
        register_table(
            self.spark, f"{prefix}_fact", self.fact.path, self.fact.schema, ["day"]
        )
        register_table(
            self.spark, f"{prefix}_dim_brands", self.brands.path, self.brands.schema
        )
        register_table(
            self.spark,
            f"{prefix}_dim_categories",
            self.categories.path,
            self.categories.schema,
        )

    def test(self, date_range: DayRange | None = None) -> DataFrame:
        """Run ``STORED_RULES``, write the report and return it.

        Facts are immutable and their keys never span days, so only the loaded ``date_range`` needs testing.
        """
        tables = {
            "fact": self.fact.read(date_range),
            "dim_brands": self.brands.read(),
            "dim_categories": self.categories.read(),
            "dim_dates": calendar_dimension(self.spark, last=self.calendar_end),
        }
        return overwrite_and_read(
            run_rules(tables, STORED_RULES), f"{self.folder}/test_report"
        )

    def described_facts(self) -> DataFrame:
        """Return the fact table joined to the brand and category dimensions."""
        brands = self.brands.read().drop("run_no")
        categories = self.categories.read().drop("run_no")
        return (
            self.fact.read()
            .join(brands, "brand_hash")
            .join(categories, "category_hash")
        )


def _with_run_no(df: DataFrame, run_no: int | None) -> DataFrame:
    return df.withColumn("run_no", lit(run_no).cast("int"))
