"""DuckDB reference queries that define the expected output of the cleaning jobs."""

from shelftrail.plans.extraction.sql import GROCER_ELEMENTS
from shelftrail.plans.sql import DAY, FEED_TIME, FILE_DATE

TAGGED_COLUMNS = """
SELECT created_at, item_url, brand AS brand_market, price AS price_market, prev_price AS prev_price_market
FROM market_prices
"""

MAPPED_COLUMNS = """
SELECT item_url AS product_url, sku AS product_code, name AS product_name, price AS price_text,
    '' AS supplier_name, '' AS stock_state
FROM market_feed
"""

SNAKE_CASE_PRODUCTS = f"""
SELECT response_id, position, p ->> 'id' AS id, p ->> 'productOrigin' AS product_origin,
    p ->> 'productCategoriesHearchi' AS product_categories_path, CAST(p ->> 'isExpress' AS BOOLEAN) AS is_express,
    p ->> 'VAT' AS v_a_t
FROM {GROCER_ELEMENTS}
"""

CATEGORY_BADGE_ROWS = """
SELECT source_id, fetched_at, c.level AS category_level, c.name AS category_name, unnest(badges) AS badge
FROM (SELECT source_id, fetched_at, unnest(category) AS c, badges FROM grocer_catalog)
"""

STOCK_LINK_ROWS = """
SELECT * EXCLUDE (links), unnest(['product_url', 'image']) AS link_field,
    unnest([links.product_url.href, links.image.href]) AS href, unnest([links.product_url.rel, links.image.rel]) AS rel
FROM (
    SELECT source_id, fetched_at, links, unnest(['stock_level_status', 'value']) AS stock_field,
        unnest([stock.stock_level_status, CAST(stock.value AS VARCHAR)]) AS stock_value
    FROM grocer_catalog
)
"""

TYPED_FEED = rf"""
SELECT item_url,
    CAST(try_strptime(regexp_extract(trim({FILE_DATE}, ' '), '^\d{{8}}$'), '%Y%m%d') AS DATE) AS file_date,
    {FEED_TIME} AS created_at,
    try_cast(trunc(try_cast(regexp_extract(trim(price, ' '), '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE))
        AS INTEGER) AS price,
    try_cast(regexp_extract(trim(rating, ' '), '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE) AS rating, discount
FROM market_feed
"""

OFFER_END_TIMES = r"""
WITH seconds AS (
    SELECT *, try_cast(regexp_extract(trim(offer_ends, ' '), '^(-?\d+)(\.\d+)?$', 1) AS BIGINT) AS s FROM grocer_catalog
), times AS (
    SELECT *, CASE WHEN s >= epoch(DATE '1900-01-01') AND s < epoch(DATE '10000-01-01')
        THEN make_timestamp(s * 1000000) END AS t
    FROM seconds
)
SELECT source_id, fetched_at, strftime(t, '%Y-%m-%d %H:%M:%S') AS offer_ends, CAST(t AS DATE) AS offer_ends_date
FROM times
"""

FILLED_COLUMNS = """
SELECT source_id, fetched_at, coalesce(name, brand.name, source_id) AS name,
    CASE WHEN NOT isnan(price.offer) THEN price.offer ELSE price.regular END AS pay_price
FROM grocer_catalog
"""

CLEAN_URLS = "SELECT file_name, item_url, regexp_replace(trim(item_url, ' '), '/$', '') AS clean_url FROM market_feed"

HASH_KEYS = """
SELECT sku, brand, name, md5(coalesce(sku, '')) AS sku_key, md5(concat(brand, '-', name)) AS product_key,
    md5(coalesce(brand, '')) AS product_key_first
FROM market_feed
"""

PARSED_PRICES = r"""
SELECT item_url, prev_price, regexp_extract(kept, '^\d*(\.\d?\d?)?') AS price_text,
    regexp_extract(kept, '^\d*') AS whole_text,
    CASE WHEN regexp_matches(price_text, '\d') THEN CAST(price_text AS DOUBLE) END AS amount
FROM (SELECT *, regexp_replace(prev_price, '[^0-9|.]', '', 'g') AS kept FROM market_feed)
"""

RANGE_DAY_TOTALS = f"""
WITH days AS (
    SELECT start_phrase, end_phrase,
        CAST(unnest(generate_series(CAST(a AS TIMESTAMP), CAST(b AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
    FROM (VALUES
        ('today', 'today', '2024-10-31', '2024-10-31'), ('7_days_ago', 'yesterday', '2024-10-24', '2024-10-30'),
        ('2_weeks_ago', '1_week_ago', '2024-10-17', '2024-10-24'), ('1_month_ago', 'today', '2024-09-30', '2024-10-31'),
        ('1_year_ago', '2_months_ago', '2023-10-31', '2024-08-31'), ('today', '3_days_ago', '2024-10-31', '2024-10-28')
    ) ranges (start_phrase, end_phrase, a, b)
)
SELECT start_phrase, end_phrase, day, count(created_at) AS row_count, CAST(sum(price) AS BIGINT) AS price_sum
FROM days LEFT JOIN market_prices ON {DAY} = day GROUP BY ALL
"""

LATEST_FEED_RECORDS = f"""
SELECT DISTINCT * FROM (SELECT * EXCLUDE (file_name) REPLACE ({FEED_TIME} AS created_at) FROM market_feed)
QUALIFY created_at = max(created_at) OVER (PARTITION BY coalesce(sku, ''), coalesce(item_url, ''))
"""

DISTINCT_OBSERVATIONS = """
SELECT * EXCLUDE (loaded_at), count(*) AS copies, min(loaded_at) AS first_loaded_at FROM market_prices GROUP BY ALL
"""

UNSEEN_SKUS = """
WITH candidates AS (SELECT trim(sku, ' ') AS sku, count(*) AS feed_rows FROM market_feed GROUP BY ALL),
loaded AS (SELECT trim(sku, ' ') AS sku FROM market_prices)
SELECT 'strict' AS rule, * FROM candidates WHERE sku NOT IN (SELECT sku FROM loaded)
UNION ALL SELECT 'skip_nulls', * FROM candidates ANTI JOIN loaded USING (sku) WHERE sku IS NOT NULL
UNION ALL SELECT 'keep_nulls', * FROM candidates ANTI JOIN loaded USING (sku)
"""

ROWS_TO_CHUNK = "SELECT created_at, item_url, price, loaded_at FROM market_prices"
