"""Registry of jobs that run on a directory of tables, grouped by topic. Each job takes ``(spark, data_dir)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelftrail.plans.assortment import packs, shelves
from shelftrail.plans.cleaning import reshaping, rows, values
from shelftrail.plans.extraction import coverage, export, pharmacy
from shelftrail.plans.learning import forecast, matches, segments
from shelftrail.plans.learning import products as product_models
from shelftrail.plans.marts import (
    candidate,
    catalog,
    end_to_end,
    facts,
    incremental,
    losses,
    unified,
    upsert,
)
from shelftrail.plans.matching import brands, products
from shelftrail.plans.pricing import (
    categories,
    history,
    indexes,
    promotions,
    shifts,
    sketches,
)
from shelftrail.plans.quality import crawl_checks, feed_checks, warehouse_checks
from shelftrail.plans.staging import feed_reports
from shelftrail.plans.warehouse import history as stored_history
from shelftrail.plans.warehouse import reporting

Job = Callable[..., DataFrame]

TOPICS: dict[str, tuple[Job, ...]] = {
    "Extraction": (
        export.extract_all_shops,
        export.extract_market_listings,
        export.extract_grocer_products,
        export.extract_babyshop_listings,
        export.extract_pharmacy_products,
        pharmacy.pharmacy_brand_dictionary,
        pharmacy.brand_match_weighted_score,
        coverage.extraction_field_coverage,
    ),
    "Feeds and stored history": (
        feed_reports.feed_file_inventory,
        feed_reports.feed_schema_drift,
        feed_reports.feed_current_prices,
        stored_history.partitioned_history_write,
        reporting.reporting_extract,
    ),
    "Star schema": (
        facts.stg_prices_day,
        facts.stg_prices_exact,
        incremental.market_mart_build,
        incremental.grocer_mart_build,
        incremental.dim_brands_load,
        incremental.dim_categories_load,
        candidate.mart_test_report,
        end_to_end.feed_to_mart_run,
        upsert.fact_prices_upsert,
        unified.unified_fact_prices,
        unified.dim_products_build,
        unified.product_price_ranges,
        unified.calendar_activity,
        catalog.mart_catalog_publish,
        losses.mart_loss_audit,
    ),
    "Cleaning": (
        reshaping.affix_columns,
        reshaping.map_columns,
        reshaping.snake_case_columns,
        reshaping.nested_to_json,
        reshaping.explode_arrays,
        reshaping.unstack_structs,
        values.typed_cast,
        values.epoch_columns,
        values.coalesce_columns,
        values.clean_url,
        values.md5_keys,
        values.parse_price,
        rows.relative_date_range,
        rows.chunk_assign,
        rows.dedup_max_date,
        rows.distinct_rows,
        rows.unseen_keys_null_aware,
    ),
    "Quality": (
        warehouse_checks.dq_not_null,
        warehouse_checks.dq_unique,
        warehouse_checks.dq_relationships,
        warehouse_checks.price_outliers,
        feed_checks.feed_typing_quarantine,
        feed_checks.feed_price_asof_check,
        crawl_checks.crawl_coverage,
        crawl_checks.grocer_crawl_completeness,
        crawl_checks.pagination_walk,
    ),
    "Prices": (
        history.price_change_events,
        history.price_validity_periods,
        history.daily_price_grid,
        history.rolling_price_stats,
        shifts.price_level_shifts,
        promotions.discount_audit,
        promotions.promotion_spells,
        categories.top_price_movers,
        categories.price_change_frequency,
        categories.category_tree_prices,
        categories.brand_month_dashboard,
        indexes.category_price_index,
        indexes.basket_cost_daily,
        indexes.time_product_price_index,
        sketches.approx_distinct_products,
        sketches.approx_price_quantiles,
        sketches.approx_frequent_values,
    ),
    "Assortment": (
        packs.pack_size_changes,
        packs.unit_price_ranking,
        shelves.stockout_spells,
        shelves.assortment_churn,
    ),
    "Matching": (
        products.product_identity_clusters,
        products.cross_shop_price_gap,
        products.similar_names_across_shops,
        brands.fuzzy_brand_match,
        brands.brand_alias_clusters,
    ),
    "Learning": (
        product_models.learn_category_from_name,
        product_models.learn_price_from_attributes,
        matches.learn_product_matches,
        forecast.forecast_product_prices,
        segments.price_behaviour_segments,
    ),
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in TOPICS.values() for job in jobs}


def get_job_summary(job: Job) -> str:
    """Return a summary of the job, taken from the first line of its docstring."""
    return (
        job.__doc__.splitlines()[0].partition("; see ")[0].rstrip(".").replace("``", "")
        + "."
    )
