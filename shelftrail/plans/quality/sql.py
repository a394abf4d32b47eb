"""DuckDB reference queries that define the expected results of the data quality checks."""

from shelftrail.plans.extraction.sql import GROCER_BODIES
from shelftrail.plans.sql import (
    BOTH_SHOPS,
    DAY,
    FEED_PRICE,
    FEED_TIME,
    VALID_FEED_ROWS,
    URL,
    lower_median,
    priced_observations,
)

NULLS_PER_LOAD_DAY = " UNION ALL ".join(f"""
    SELECT source || '_prices' AS table_name, '{name}' AS column_name, CAST(loaded_at AS DATE) AS load_day,
        count(*) AS row_count, count(*) - count({name}) AS failures, failures / row_count AS failure_share
    FROM {BOTH_SHOPS} GROUP BY 1, 3
    """ for name in ("created_at", "item_url", "price", "brand", "category"))

DUPLICATE_KEYS = f"""
SELECT source || '_prices' AS table_name, created_at, {URL} AS url, count(*) AS row_count,
    count(DISTINCT price) AS prices, min(price) AS min_price, max(price) AS max_price
FROM {BOTH_SHOPS} WHERE item_url IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

ORPHANS = f"""
WITH children AS (
    SELECT 'brand' AS test, trim(brand, ' ') AS orphan FROM market_prices
    UNION ALL SELECT 'url', {URL} FROM market_feed
    UNION ALL SELECT 'date', CAST({DAY} AS VARCHAR) FROM market_prices
    WHERE {DAY} NOT BETWEEN '2020-01-01' AND '2024-11-30'
), parents AS (
    SELECT 'brand' AS test, trim(brand, ' ') AS orphan FROM brand_list UNION ALL SELECT 'url', {URL} FROM market_prices
)
SELECT test, orphan, count(*) AS row_count
FROM children ANTI JOIN parents USING (test, orphan) WHERE orphan IS NOT NULL GROUP BY ALL
"""

PRICE_OUTLIERS = f"""
WITH seen AS (SELECT DISTINCT url, created_at, price FROM {priced_observations()}),
usual AS (SELECT url, {lower_median("price")} AS median_price, count(*) AS observations FROM seen GROUP BY url)
SELECT *, CASE WHEN price > median_price THEN 'high' ELSE 'low' END AS direction
FROM seen JOIN usual USING (url)
WHERE observations >= 5 AND greatest(price, median_price) > 5 * CAST(least(price, median_price) AS BIGINT)
"""

TYPED_FEED_WITH_REASONS = rf"""
WITH typed AS (
    SELECT file_name, item_url, {FEED_TIME} AS created_at, {FEED_PRICE} AS price,
        try_cast(regexp_extract(regexp_extract(replace(prev_price, ',', ''), '\d+'), '^\d{{1,9}}$') AS INTEGER)
            AS prev_price,
        try_cast(regexp_extract(regexp_extract(replace(voters, ',', ''), '\((\d+)\)', 1), '^\d{{1,9}}$') AS INTEGER)
            AS voters,
        try_cast(regexp_extract(trim(rating, ' '), '^\d+(\.\d+)?') AS DOUBLE) AS rating,
        try_cast(regexp_extract(discount, '(\d+(\.\d+)?)%', 1) AS DOUBLE) AS discount
    FROM market_feed
)
SELECT *, CASE WHEN coalesce(trim(item_url, ' '), '') = '' THEN 'no_url' WHEN created_at IS NULL THEN 'bad_time'
    WHEN coalesce(price, 0) = 0 THEN 'bad_price' END AS reject_reason
FROM typed
"""

FEED_PRICES_AS_OF = f"""
SELECT f.*, k.created_at AS known_at, k.price AS known_price,
    f.price > 2 * CAST(k.price AS BIGINT) OR 2 * CAST(f.price AS BIGINT) < k.price AS suspect
FROM (SELECT DISTINCT * FROM {VALID_FEED_ROWS}) f
ASOF LEFT JOIN (SELECT url, created_at, min(price) AS price FROM {priced_observations()} GROUP BY ALL) k
    ON f.url = k.url AND f.created_at >= k.created_at
"""

CRAWL_COVERAGE = f"""
WITH used AS (SELECT *, {DAY} AS day FROM {BOTH_SHOPS} WHERE created_at >= TIMESTAMP '2020-01-01'),
days AS (
    SELECT source, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM used GROUP BY source
), counts AS (
    SELECT source, day, count(created_at) AS row_count, count(DISTINCT {URL}) AS urls,
        count(*) FILTER (loaded_at > created_at + INTERVAL 24 HOUR) AS late_rows
    FROM days LEFT JOIN used USING (source, day) GROUP BY ALL
)
SELECT *, avg(urls) OVER (PARTITION BY source ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_urls,
    CASE WHEN row_count = 0 THEN 'missing' WHEN urls < usual_urls / 2 THEN 'thin' ELSE 'ok' END AS status
FROM counts
"""

CRAWL_COMPLETENESS = f"""
WITH pages AS (
    SELECT crawl_id,
        CASE WHEN doc IS NOT NULL THEN coalesce(CAST(doc ->> '$.pagination.currentPage' AS BIGINT), 1) END AS page,
        CASE WHEN doc IS NOT NULL THEN coalesce(CAST(doc ->> '$.pagination.totalPages' AS BIGINT), 1) END AS total
    FROM {GROCER_BODIES}
), crawls AS (
    SELECT crawl_id, count(*) AS responses, count(page) AS readable, max(total) AS total_pages, list(page) AS seen,
        generate_series(1, coalesce(max(total), 1)) AS expected
    FROM pages GROUP BY crawl_id
)
SELECT crawl_id, responses, readable, total_pages, len([p FOR p IN expected IF list_contains(seen, p)]) AS pages_seen,
    list_min([p FOR p IN expected IF NOT list_contains(seen, p)]) AS first_missing, first_missing IS NULL AS complete
FROM crawls
"""
