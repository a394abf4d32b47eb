"""Run a corpus job over a folder of tables and write its result to OUTPUT/JOB."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelftrail.llm import queries
from shelftrail.session import build_session
from shelftrail.sources.parquet import write_parquet

JOBS = {
    job.__name__: job
    for job in (
        queries.page_main_texts,
        queries.language_predictions,
        queries.quality_scores,
        queries.simhash_components,
        queries.benchmark_overlaps,
        queries.secret_report,
        queries.license_report,
        queries.document_token_counts,
        queries.packing_plan,
        queries.nearest_embeddings,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job. Cluster settings come from spark-submit or spark-defaults.conf."""
    parser = argparse.ArgumentParser(
        prog="python -m shelftrail.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(name, help=job.__doc__.replace("``", ""))
        job_parser.add_argument(
            "--data", required=True, help="folder of input tables, each TABLE.parquet"
        )
        job_parser.add_argument("--output", required=True, help="folder to write to")
    args = parser.parse_args(argv)
    write_parquet(
        JOBS[args.job](spark or build_session(), args.data), f"{args.output}/{args.job}"
    )
