"""Every job that SQL can state gives the same columns, types and rows as that SQL in DuckDB."""

import pytest

from shelftrail.plans.assortment import packs, shelves
from shelftrail.plans.assortment import sql as assortment_sql
from shelftrail.plans.cleaning import reshaping, rows, values
from shelftrail.plans.cleaning import sql as cleaning_sql
from shelftrail.plans.extraction import export
from shelftrail.plans.extraction import sql as extraction_sql
from shelftrail.plans.marts import (
    candidate,
    end_to_end,
    facts,
    incremental,
    losses,
    unified,
    upsert,
)
from shelftrail.plans.marts import sql as marts_sql
from shelftrail.plans.matching import products
from shelftrail.plans.matching import sql as matching_sql
from shelftrail.plans.pricing import categories, history, indexes, promotions, shifts
from shelftrail.plans.pricing import sql as pricing_sql
from shelftrail.plans.quality import crawl_checks, feed_checks, warehouse_checks
from shelftrail.plans.quality import sql as quality_sql
from shelftrail.plans.staging import feed_reports
from shelftrail.plans.staging import sql as staging_sql
from shelftrail.plans.warehouse import reporting
from shelftrail.plans.warehouse import sql as warehouse_sql
from shelftrail.session import map_concurrently
from tests.support import assert_matches_sql, get_physical_plan

CASES = [
    (export.extract_grocer_products, extraction_sql.GROCER_PRODUCT_RECORDS),
    (feed_reports.feed_file_inventory, staging_sql.FILE_INVENTORY),
    (feed_reports.feed_schema_drift, staging_sql.FIELD_PROFILE),
    (feed_reports.feed_current_prices, staging_sql.CURRENT_FEED_PRICES),
    (reporting.reporting_extract, warehouse_sql.LATEST_PRODUCT_RECORDS),
    (facts.stg_prices_day, marts_sql.LATEST_DAY_PRICES),
    (facts.stg_prices_exact, marts_sql.LATEST_DAY_PRICES_BY_SECOND),
    (incremental.market_mart_build, marts_sql.MARKET_FACT),
    (incremental.grocer_mart_build, marts_sql.GROCER_FACT),
    (incremental.dim_brands_load, marts_sql.BRAND_DIMENSIONS),
    (incremental.dim_categories_load, marts_sql.CATEGORY_DIMENSIONS),
    (candidate.mart_test_report, marts_sql.CANDIDATE_TEST_REPORT),
    (end_to_end.feed_to_mart_run, marts_sql.ENRICHED_FEED_FACT),
    (upsert.fact_prices_upsert, marts_sql.MERGED_DAILY_PRICES),
    (unified.unified_fact_prices, marts_sql.UNIFIED_FACT),
    (unified.dim_products_build, marts_sql.PRODUCT_DIMENSION),
    (unified.product_price_ranges, marts_sql.PRODUCT_PRICE_RANGES),
    (unified.calendar_activity, marts_sql.CALENDAR_ACTIVITY),
    (reshaping.affix_columns, cleaning_sql.TAGGED_COLUMNS),
    (reshaping.map_columns, cleaning_sql.MAPPED_COLUMNS),
    (reshaping.snake_case_columns, cleaning_sql.SNAKE_CASE_PRODUCTS),
    (reshaping.explode_arrays, cleaning_sql.CATEGORY_BADGE_ROWS),
    (reshaping.unstack_structs, cleaning_sql.STOCK_LINK_ROWS),
    (values.typed_cast, cleaning_sql.TYPED_FEED),
    (values.epoch_columns, cleaning_sql.OFFER_END_TIMES),
    (values.coalesce_columns, cleaning_sql.FILLED_COLUMNS),
    (values.clean_url, cleaning_sql.CLEAN_URLS),
    (values.md5_keys, cleaning_sql.HASH_KEYS),
    (values.parse_price, cleaning_sql.PARSED_PRICES),
    (rows.relative_date_range, cleaning_sql.RANGE_DAY_TOTALS),
    (rows.dedup_max_date, cleaning_sql.LATEST_FEED_RECORDS),
    (rows.distinct_rows, cleaning_sql.DISTINCT_OBSERVATIONS),
    (rows.unseen_keys_null_aware, cleaning_sql.UNSEEN_SKUS),
    (warehouse_checks.dq_not_null, quality_sql.NULLS_PER_LOAD_DAY),
    (warehouse_checks.dq_unique, quality_sql.DUPLICATE_KEYS),
    (warehouse_checks.dq_relationships, quality_sql.ORPHANS),
    (warehouse_checks.price_outliers, quality_sql.PRICE_OUTLIERS),
    (feed_checks.feed_typing_quarantine, quality_sql.TYPED_FEED_WITH_REASONS),
    (feed_checks.feed_price_asof_check, quality_sql.FEED_PRICES_AS_OF),
    (crawl_checks.crawl_coverage, quality_sql.CRAWL_COVERAGE),
    (crawl_checks.grocer_crawl_completeness, quality_sql.CRAWL_COMPLETENESS),
    (history.price_change_events, pricing_sql.PRICE_CHANGES),
    (history.price_validity_periods, pricing_sql.VALIDITY_PERIODS),
    (history.daily_price_grid, pricing_sql.PRICE_GRID),
    (history.rolling_price_stats, pricing_sql.ROLLING_STATS),
    (shifts.price_level_shifts, pricing_sql.LEVEL_SHIFTS),
    (losses.mart_loss_audit, marts_sql.LOAD_OUTCOMES),
    (promotions.discount_audit, pricing_sql.DISCOUNT_CLASSIFICATIONS),
    (promotions.promotion_spells, pricing_sql.PROMOTION_PERIODS),
    (categories.top_price_movers, pricing_sql.TOP_MOVERS),
    (categories.price_change_frequency, pricing_sql.CHANGE_FREQUENCY),
    (categories.category_tree_prices, pricing_sql.CATEGORY_TREE),
    (categories.brand_month_dashboard, pricing_sql.MONTHLY_BRAND_ROLLUP),
    (indexes.category_price_index, pricing_sql.CHAINED_INDEX),
    (indexes.basket_cost_daily, pricing_sql.BASKET_COST),
    (packs.pack_size_changes, assortment_sql.PACK_SIZE_CHANGES),
    (packs.unit_price_ranking, assortment_sql.LOWEST_UNIT_PRICES),
    (shelves.stockout_spells, assortment_sql.STOCKOUT_SPELLS),
    (shelves.assortment_churn, assortment_sql.WEEKLY_CHURN),
    (products.product_identity_clusters, matching_sql.PRODUCT_CLUSTERS),
    (products.cross_shop_price_gap, matching_sql.PRICE_GAPS),
    (products.similar_names_across_shops, matching_sql.SIMILAR_NAMES),
]


@pytest.mark.parametrize(("job", "sql"), CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_its_sql(spark, sample_dir, messy_dir, empty_dir, job, sql):
    def check(data_dir):
        result = job(spark, data_dir)
        assert_matches_sql(result, data_dir, sql)
        assert not any(
            step in get_physical_plan(result)
            for step in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        )

    map_concurrently(spark, check, [sample_dir, messy_dir, empty_dir])
