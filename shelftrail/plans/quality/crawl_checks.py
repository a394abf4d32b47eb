"""Crawl coverage and completeness checks."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    from_json,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)

from shelftrail.functions.documents import parse_document
from shelftrail.functions.times import is_later_by
from shelftrail.operators.days import fill_gaps
from shelftrail.operators.graphs import follow_links
from shelftrail.operators.skew import join_summary
from shelftrail.plans.extraction.grocer import PAGINATION_SCHEMA, RESPONSE_SCHEMA
from shelftrail.plans.extraction.market import next_page_url
from shelftrail.plans.observations import dated_observations
from shelftrail.session import checkpoint
from shelftrail.sources.tables import read_all_prices, read_payloads

LATE_AFTER = datetime.timedelta(hours=24)


def daily_coverage(observations: DataFrame) -> DataFrame:
    """Count rows, distinct products and late-arriving rows per ``source`` and calendar day.

    The ``status`` is 'missing' if there are no rows, 'thin' if the product count is below half of
    ``usual_urls`` (its mean over the previous seven days), and otherwise 'ok'.
    """
    is_late = is_later_by(col("loaded_at"), col("created_at"), LATE_AFTER)
    counts = (
        dated_observations(observations)
        .groupBy("source", "day")
        .agg(
            count("*").alias("row_count"),
            count_distinct("url").alias("urls"),
            count_if(is_late).alias("late_rows"),
        )
    )
    prior_week_window = Window.partitionBy("source").orderBy("day").rowsBetween(-7, -1)
    daily_stats = fill_gaps(counts, ["source"], "day").withColumn(
        "usual_urls", avg("urls").over(prior_week_window)
    )
    status = when(col("row_count") == 0, "missing").when(
        2 * col("urls") < col("usual_urls"), "thin"
    )
    return daily_stats.withColumn("status", status.otherwise("ok"))


def _fetched_pages(responses: DataFrame) -> DataFrame:
    """Return ``fetches`` and the reported ``total`` per crawl and page; ``page`` is null for unparseable responses."""

    def get_pagination_field(field: str) -> Column:
        return when(isnotnull("body.products"), coalesce(col("paging")[field], lit(1)))

    bodies = responses.select(
        "crawl_id", parse_document("body", RESPONSE_SCHEMA).alias("body")
    )
    return (
        bodies.withColumn("paging", from_json("body.pagination", PAGINATION_SCHEMA))
        .groupBy("crawl_id", get_pagination_field("currentPage").alias("page"))
        .agg(
            count("*").alias("fetches"),
            F.max(get_pagination_field("totalPages")).alias("total"),
        )
    )


def page_completeness(responses: DataFrame) -> DataFrame:
    """Check each crawl of a paginated listing against the maximum page count reported in its responses.

    ``first_missing`` is the page to resume fetching from, or null for a ``complete`` crawl.
    """
    pages = checkpoint(_fetched_pages(responses))
    crawls = pages.groupBy("crawl_id").agg(
        F.sum("fetches").alias("responses"),
        F.sum(when(isnotnull("page"), col("fetches")).otherwise(0)).alias("readable"),
        F.max("total").alias("total_pages"),
    )

    # The first gap is page 1 or follows a fetched page, so there is no need to materialize the full page range.
    fetched_page = when(col("page").between(1, col("total_pages")), col("page"))
    next_page = when(fetched_page < col("total_pages"), fetched_page + 1)
    first_page = when(coalesce("total_pages", lit(1)) >= 1, 1)
    exploded_pages = join_summary(pages, crawls, ["crawl_id"], "responses").select(
        *crawls.columns,
        posexplode(array(fetched_page, next_page, first_page)).alias("kind", "page"),
    )
    candidates = exploded_pages.groupBy(*crawls.columns, "page").agg(
        bool_or(col("kind") == 0).alias("is_seen")
    )
    report = candidates.groupBy(crawls.columns).agg(
        count(when(col("is_seen"), col("page"))).alias("pages_seen"),
        F.min(when(~col("is_seen"), col("page"))).alias("first_missing"),
    )
    return report.withColumn("complete", isnull("first_missing"))


def trace_pagination(pages: DataFrame) -> DataFrame:
    """Traverse each crawl's next-page links from its first page, using the latest fetch of each URL.

    The ``ending`` is 'end' if the last page has no next-page link, 'missing' if the link's target was not
    fetched, and 'loop' if it points to a page already visited.
    """
    fetches = pages.select(
        col("crawl_id").alias("group"),
        col("url").alias("node"),
        struct("fetched_at", "page_id").alias("fetch"),
        next_page_url("html").alias("next"),
    )
    urls = checkpoint(
        fetches.groupBy("group", "node").agg(
            max_by("next", "fetch").alias("next"), F.min("fetch").alias("fetch")
        )
    )
    links = urls.drop("fetch")
    start_nodes = urls.groupBy("group").agg(
        min_by("node", "fetch").alias("start"), count("*").alias("nodes")
    )

    visited_nodes = follow_links(links, start_nodes)
    traversals = visited_nodes.groupBy("group").agg(
        count("*").alias("reached"), max_by("node", "step").alias("node")
    )
    fetched_urls = links.select(
        "group", col("node").alias("next"), lit(True).alias("was_fetched")
    )
    end_nodes = (
        traversals.join(start_nodes, "group")
        .join(links, ["group", "node"])
        .join(fetched_urls, ["group", "next"], "left")
    )
    return end_nodes.select(
        col("group").alias("crawl_id"),
        col("nodes").alias("pages_fetched"),
        col("reached").alias("pages_reached"),
        col("node").alias("last_url"),
        when(isnull("next"), "end")
        .when(col("was_fetched"), "loop")
        .otherwise("missing")
        .alias("ending"),
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each shop's daily crawl was full, partial or missing; see :func:`daily_coverage`."""
    return daily_coverage(read_all_prices(spark, data_dir))


def grocer_crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each grocer crawl fetched all expected pages; see :func:`page_completeness`."""
    return page_completeness(read_payloads(spark, data_dir, "grocer_responses"))


def pagination_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each marketplace crawl's next-page links to determine why it ended; see :func:`trace_pagination`."""
    return trace_pagination(read_payloads(spark, data_dir, "market_pages"))
