"""Incrementally load new landing files into the warehouse, regardless of their file dates."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, isnull, lit

from shelftrail.plans.staging.stage import StagingArea, stage_records
from shelftrail.plans.warehouse.ledger import ANY_DATE, FileLedger
from shelftrail.plans.warehouse.loads import warehouse_rows
from shelftrail.session import checkpoint, map_concurrently
from shelftrail.shops import WAREHOUSE_SHOPS, Shop
from shelftrail.sources.landing import (
    FeedFolder,
    parse_feed_files,
    records_or_placeholders,
)
from shelftrail.sources.parquet import overwrite_and_read
from shelftrail.sources.tables import union_all
from shelftrail.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def catch_up(
    landing_dir: str,
    staging: StagingArea,
    warehouse: Warehouse,
    shops: Iterable[Shop] = WAREHOUSE_SHOPS,
    run_no: int | None = None,
) -> None:
    """Stage and append the files that have not been ingested yet; already ingested files are not opened.

    Malformed and empty files are also marked as ingested, but yield no records. A newly created table has all
    declared fields and each row's ``file_path``; an existing table receives only those in its schema.
    """

    def ingest_new_files(shop: Shop) -> None:
        landing = FeedFolder(staging.spark, landing_dir, shop.name)
        ledger = FileLedger(staging, warehouse, shop)
        loaded_files = ledger.taken()
        new_files = checkpoint(
            landing.listing().join(loaded_files, "file_path", "anti")
        )
        if new_files.isEmpty():
            log.info("%s holds all landed files", shop.prices_table)
            return

        load_id = f"{ANY_DATE}.{uuid.uuid4().hex}"
        parsed = parse_feed_files(
            landing.open(new_files), shop.feed_fields, keep_undeclared=True
        )
        parsed = parsed.withColumn("bad", isnull("records"))
        rows = records_or_placeholders(
            parsed, shop.feed_fields, "file_path", "file_date", "bad"
        )
        staged = overwrite_and_read(
            stage_records(rows, shop),
            f"{staging.folder}/_batches/{shop.name}/{load_id}",
        )

        loaded_dates = loaded_files.select(
            "file_date", lit(True).alias("late")
        ).distinct()
        manifest = (
            staged.select("file_path", "file_date", "bad")
            .distinct()
            .join(loaded_dates, "file_date", "left")
        )
        ledger.note(
            manifest.fillna({"late": False}).withColumn(
                "run_no", lit(run_no).cast("int")
            ),
            load_id,
        )

        extra_columns = {"file_path", *shop.staged_only}
        if warehouse.has_table(shop.prices_table):
            extra_columns &= set(warehouse.read(shop.prices_table).columns)
        records = staged.filter("is_record").drop("is_record", "bad")
        warehouse.load(
            warehouse_rows(records, shop, keep=extra_columns),
            shop.prices_table,
            "append",
            load_id,
        )
        log.info("appended the new files of %s", shop.name)

    map_concurrently(staging.spark, ingest_new_files, shops)


def ingested_files(
    staging: StagingArea, warehouse: Warehouse, shops: Iterable[Shop] = WAREHOUSE_SHOPS
) -> DataFrame:
    """Return each file ingested by :func:`catch_up`, with its warehouse counts of ``records`` and distinct ``urls``.

    A file is ``late`` if an earlier run ingested a file with the same date, and ``bad`` if it was malformed.
    """

    def build_shop_report(shop: Shop) -> DataFrame:
        loaded_files = FileLedger(staging, warehouse, shop).taken()
        loaded_rows = loaded_files.select("file_path", lit("").alias("item_url")).limit(
            0
        )
        if warehouse.has_table(shop.prices_table):
            loaded_rows = union_all([loaded_rows, warehouse.read(shop.prices_table)])
        url_count = count_distinct("item_url").alias("urls")
        counts = loaded_rows.groupBy("file_path").agg(
            count("*").alias("records"), url_count
        )
        report = loaded_files.join(counts, "file_path", "left").fillna(
            0, ["records", "urls"]
        )
        return report.select(
            "file_path", lit(shop.name).alias("source"), *report.columns[1:]
        )

    return union_all(map(build_shop_report, shops))
