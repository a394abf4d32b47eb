"""DuckDB reference queries that define the expected contents of the reporting extract and the price history."""

from shelftrail.plans.sql import REPAIRED_TIME

LATEST_PRODUCT_RECORDS = f"""
WITH feeds AS (
    SELECT 'market' AS source, item_url, created_at, name, category, price, '' AS stock_status FROM market_feed
    UNION ALL
    SELECT 'grocer', item_url, created_at, name, coalesce(category_hierarchy, category), price, stock_status
    FROM grocer_feed
), latest AS (
    SELECT *, regexp_replace(trim(item_url, ' '), '/$', '') AS url, {REPAIRED_TIME} AS observed_at
    FROM feeds WHERE item_url IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY source, url ORDER BY observed_at DESC) = 1
)
SELECT DISTINCT source, md5(source || '-' || url) AS product_key, url, observed_at, name AS product_name, category,
    price, stock_status, strftime(observed_at, '%Y') AS year, strftime(observed_at, '%m') AS month,
    strftime(observed_at, '%d') AS day
FROM latest
"""

HISTORY_FOLDER_TOTALS = """
SELECT strftime(created_at, '%Y') AS year, strftime(created_at, '%m') AS month, strftime(created_at, '%d') AS day,
    count(*) AS row_count, CAST(sum(price) AS BIGINT) AS price_sum
FROM market_prices GROUP BY ALL
"""
