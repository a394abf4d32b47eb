"""Run the price-history jobs. Cluster settings come from spark-submit or spark-defaults.conf."""

from __future__ import annotations

import argparse
import dataclasses
import datetime
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from shelftrail.jobs import JOBS, TOPICS, Job, get_job_summary
from shelftrail.operators.data_tests import DataTestsFailed, assert_tests_passed
from shelftrail.operators.days import resolve_relative_date, today
from shelftrail.plans.extraction.export import extract_all_shops
from shelftrail.plans.marts.backfill import backfill
from shelftrail.plans.marts.catalog import publish_calendar
from shelftrail.plans.marts.facts import GRAINS
from shelftrail.plans.marts.incremental import load_latest_day
from shelftrail.plans.marts.store import Mart
from shelftrail.plans.staging.stage import StagingArea, describe_shop
from shelftrail.plans.warehouse.catch_up import catch_up
from shelftrail.plans.warehouse.history import DailyHistory
from shelftrail.plans.warehouse.loads import load_day, load_everything
from shelftrail.session import build_session
from shelftrail.shops import ALL_SHOPS, WAREHOUSE_SHOPS, Shop, select_shops, read_shops
from shelftrail.sources.commits import list_commits
from shelftrail.sources.jdbc import URL_VARIABLE, JdbcWarehouse
from shelftrail.sources.landing import FeedFolder, shop_folders
from shelftrail.sources.parquet import write_parquet
from shelftrail.sources.warehouse import LOAD_MODES, ParquetWarehouse, Warehouse
from shelftrail.streaming.categories import CrawlSessions, DailyCategoryStats
from shelftrail.streaming.facts import FactAppender
from shelftrail.streaming.job import stream_observations
from shelftrail.streaming.products import LatestPrices, PriceAlerts
from shelftrail.streaming.staging import FileStager

OBSERVATION_STREAMS = {
    "facts": FactAppender,
    "latest-prices": LatestPrices,
    "alerts": PriceAlerts,
    "category-stats": DailyCategoryStats,
    "crawl-sessions": CrawlSessions,
}


class UsageError(Exception):
    """Raised when command-line options are invalid or incompatible."""


def _day(text: str) -> datetime.date:
    """Parse a date given as 2024-12-03, 20241203 or a relative date such as 'yesterday'."""
    return (
        datetime.date.fromisoformat(text)
        if text[-1:].isdigit()
        else resolve_relative_date(text)
    )


def _file_date(text: str) -> str:
    return _day(text).strftime("%Y%m%d")


def _load_shops(spark: SparkSession, options: argparse.Namespace) -> list[Shop]:
    default_shops = ALL_SHOPS if options.shop else WAREHOUSE_SHOPS
    shops = select_shops(
        read_shops(spark, options.config) if options.config else default_shops,
        options.shop,
    )
    if not shops:
        raise UsageError(f"no shop is configured under the names {options.shop}")
    return shops


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return (
        ParquetWarehouse(spark, options.warehouse)
        if options.warehouse
        else JdbcWarehouse.from_environment(spark)
    )


def _get_settable_params(job: Job) -> dict[str, object]:
    """Return the job parameters that ``--set`` can override, mapped to their defaults."""
    parameters = inspect.signature(job).parameters
    return {
        name: parameters[name].default
        for name in parameters
        if name not in ("spark", "data_dir", "output_dir")
    }


def _parse_param_value(default: object, text: str) -> object:
    """Convert ``text`` to the type of the parameter's default. Tuple values are comma-separated."""
    match default:
        case bool():
            return {"true": True, "false": False}[text]
        case datetime.date():
            return _day(text)
        case tuple():
            return tuple(text.split(","))
        case None:
            return text
    return type(default)(text)


def _build_job_arguments(job: Job, options: argparse.Namespace) -> dict[str, object]:
    job_kwargs = (
        {"output_dir": options.output}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    defaults = _get_settable_params(job)
    for setting in options.set:
        name, _, raw_value = setting.partition("=")
        try:
            job_kwargs[name] = _parse_param_value(defaults[name], raw_value)
        except (KeyError, ValueError) as error:
            raise UsageError(
                f"cannot set {setting!r}; {job.__name__} takes {defaults}"
            ) from error
    return job_kwargs


def _list_jobs() -> None:
    """List the jobs available to 'run', with their summaries and parameters."""
    for topic, jobs in TOPICS.items():
        print(f"\n{topic}")
        for job in jobs:
            parameters = ", ".join(_get_settable_params(job))
            print(
                f"  {job.__name__:28} {get_job_summary(job)}"
                + (f" [{parameters}]" if parameters else "")
            )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job over a folder of tables and write its result to OUTPUT/JOB."""
    job = JOBS[options.job]
    write_parquet(
        job(spark, options.data, **_build_job_arguments(job, options)),
        f"{options.output}/{options.job}",
    )


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract records from fetched pages into numbered feed files in OUTPUT/landing."""
    extract_all_shops(spark, options.data, options.output, options.shop or ())


def _describe(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print shop definitions for --config, inferred from the landing folder's feed files."""
    shop_names = options.shop or shop_folders(spark, options.landing)
    print(
        json.dumps(
            [
                dataclasses.asdict(describe_shop(spark, options.landing, name))
                for name in shop_names
            ],
            indent=2,
        )
    )


def _stage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean the landing folder's feed files and stage them as Parquet, for one date or all dates."""
    StagingArea(spark, options.staging).stage_landing(
        options.landing, _load_shops(spark, options), options.date
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load all staged data, replacing the warehouse tables by default."""
    staging = StagingArea(spark, options.staging)
    load_everything(
        staging,
        _create_warehouse(spark, options),
        _load_shops(spark, options),
        options.mode,
    )


def _append(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append one staged date, today by default, to the warehouse tables."""
    staging = StagingArea(spark, options.staging)
    load_day(
        staging,
        _create_warehouse(spark, options),
        options.date,
        shops=_load_shops(spark, options),
    )


def _catch_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stage and append all landing files not yet loaded into the warehouse, regardless of date."""
    staging = StagingArea(spark, options.staging)
    catch_up(
        options.landing,
        staging,
        _create_warehouse(spark, options),
        _load_shops(spark, options),
        options.run_no,
    )


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest observations, including late-arriving ones, into a history table partitioned by day."""
    observations_df = spark.read.parquet(options.input)
    history = DailyHistory(spark, options.output, observations_df.schema)
    (history.append if options.add else history.take_in)(
        observations_df, options.load_id
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the small files that 'archive --add' wrote to a history table."""
    commit_paths = list_commits(spark, options.output).values()
    if not commit_paths:
        raise UsageError(f"{options.output} holds no history")
    history_df = spark.read.option("recursiveFileLookup", "true").parquet(*commit_paths)
    DailyHistory(spark, options.output, history_df.schema).table.compact()


def _mart(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the latest warehouse day into each shop's star schema, register its tables and run data tests."""
    warehouse = _create_warehouse(spark, options)
    reports = []
    publish_calendar(spark, options.output, options.calendar_end)
    for shop in _load_shops(spark, options):
        mart = Mart(spark, f"{options.output}/{shop.name}", options.calendar_end)
        day = load_latest_day(
            mart,
            warehouse.read_newest_day(shop.prices_table),
            shop,
            options.run_no,
            options.grain,
        )
        mart.register(shop.name)
        reports.append(mart.test((day, day) if day and not options.test_all else None))
    for report in reports:
        assert_tests_passed(report)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill each shop's star schema from the full history, resuming after the last completed month."""
    warehouse = _create_warehouse(spark, options)
    for shop in _load_shops(spark, options):
        mart = Mart(spark, f"{options.output}/{shop.name}")
        backfill(
            mart,
            warehouse.read(shop.prices_table),
            shop,
            grain=options.grain,
            redo=options.redo,
        )
        mart.register(shop.name)


def _stream_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stage one shop's feed files as they land."""
    shop, *other_shops = _load_shops(spark, options)
    if other_shops:
        raise UsageError("a stream follows one shop; choose it with --shop")
    landing = FeedFolder(spark, options.landing, shop.name)
    FileStager(spark, f"{options.output}/{shop.name}", shop).follow(
        landing, options.batch_files, options.every
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update a table by streaming observations from a folder."""
    job = OBSERVATION_STREAMS[options.stream](spark, options.output)
    job.run(
        stream_observations(spark, options.input, options.batch_files), options.every
    )


_ARGUMENTS = {
    "job": {
        "choices": list(JOBS),
        "metavar": "JOB",
        "help": "the job's name, as the command 'jobs' lists it",
    },
    "stream": {"choices": list(OBSERVATION_STREAMS)},
    "--data": {
        "required": True,
        "help": "folder of input tables, each TABLE.parquet, or a Parquet warehouse",
    },
    "--input": {"required": True, "help": "folder of Parquet files with observations"},
    "--landing": {
        "required": True,
        "help": "folder of feed files, each SHOP/yyyymmdd-NNN.json",
    },
    "--staging": {"required": True, "help": "folder of staged Parquet"},
    "--output": {"required": True, "help": "folder to write to"},
    "--load-id": {
        "required": True,
        "help": "a name for this load; a name already taken in is skipped",
    },
    "--warehouse": {
        "help": f"folder of a Parquet warehouse; by default the database at ${URL_VARIABLE}"
    },
    "--mode": {
        "choices": LOAD_MODES,
        "default": "replace",
        "help": "what becomes of the rows already there",
    },
    "--shop": {"action": "append", "help": "a shop to process; may be repeated"},
    "--config": {
        "help": "JSON file of shop definitions to use instead of the built-in ones"
    },
    "--date": {
        "type": _file_date,
        "help": "file date, such as 20241203, yesterday or 2_days_ago",
    },
    "--grain": {
        "choices": list(GRAINS),
        "default": "second",
        "help": "one price per product and day or second",
    },
    "--calendar-end": {
        "type": _day,
        "default": today(),
        "help": "last day of the calendar; today by default",
    },
    "--run-no": {
        "type": int,
        "help": "a number to mark the rows that this run inserts",
    },
    "--test-all": {
        "action": "store_true",
        "help": "test the facts of all days, not just the loaded one",
    },
    "--add": {
        "action": "store_true",
        "help": "add small files to the days instead of rewriting them",
    },
    "--redo": {
        "action": "store_true",
        "help": "go over finished months too, to take in rows that came late",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter of the job",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes'; by default stop when caught up"
    },
    "--batch-files": {
        "type": int,
        "help": "most files in one batch; by default all that have arrived",
    },
}

_COMMANDS: dict[str, tuple[Callable, str]] = {
    "jobs": (_list_jobs, ""),
    "run": (_run, "job --data --output --set"),
    "extract": (_extract, "--data --output --shop"),
    "describe": (_describe, "--landing --shop"),
    "stage": (_stage, "--landing --staging --date --shop --config"),
    "load": (_load, "--staging --warehouse --mode --shop --config"),
    "append": (_append, "--staging --warehouse --date --shop --config"),
    "catch-up": (_catch_up, "--landing --staging --warehouse --run-no --shop --config"),
    "archive": (_archive, "--input --output --load-id --add"),
    "compact": (_compact, "--output"),
    "mart": (
        _mart,
        "--warehouse --output --grain --run-no --test-all --calendar-end --shop --config",
    ),
    "backfill": (_backfill, "--warehouse --output --grain --redo --shop --config"),
    "stream-files": (
        _stream_files,
        "--landing --output --every --batch-files --shop --config",
    ),
    "stream": (_stream, "stream --input --output --every --batch-files"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelftrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (action, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. The exit status is 1 if data tests fail and 2 for invalid options."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.action is _list_jobs:
        _list_jobs()
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelftrail").setLevel(logging.INFO)
    try:
        options.action(spark or build_session(), options)
    except UsageError as error:
        parser.error(str(error))
    except DataTestsFailed as failure:
        print(f"data tests failed: {failure}", file=sys.stderr)
        return 1
    return 0
