"""DuckDB reference queries that define the expected output of the matching jobs.

DuckDB measures edit distance in bytes, so jobs that use edit distance are tested against Python instead.
"""

from shelftrail.plans.sql import BOTH_SHOPS, NAME_WORDS, URL, priced_observations

PRODUCT_CLUSTERS = f"""
WITH RECURSIVE listings AS (
    SELECT DISTINCT {URL} AS url, nullif(trim(sku, ' '), '') AS sku FROM market_prices WHERE url <> ''
), edges AS (SELECT DISTINCT a.url, b.url AS other FROM listings a JOIN listings b USING (sku)),
reach (url, member) AS (
    SELECT url, url FROM listings UNION SELECT reach.url, other FROM reach JOIN edges ON edges.url = member
)
SELECT reach.url, min(member) AS cluster_url, count(DISTINCT member) AS cluster_urls,
    count(DISTINCT sku) AS cluster_skus
FROM reach JOIN listings ON listings.url = member GROUP BY reach.url
"""

PRICE_GAPS = f"""
WITH prices AS (
    SELECT source, array_to_string({NAME_WORDS}, ' ') AS signature, day, price FROM {priced_observations(BOTH_SHOPS)}
    WHERE signature <> ''
    QUALIFY row_number() OVER (PARTITION BY source, signature, day ORDER BY created_at DESC, price) = 1
)
SELECT signature, day, m.price AS market_price, g.price AS grocer_price, g.price / m.price AS price_ratio,
    CASE WHEN m.price < g.price THEN 'market' WHEN g.price < m.price THEN 'grocer' ELSE 'same' END AS cheaper
FROM prices m JOIN prices g USING (signature, day) WHERE m.source = 'market' AND g.source = 'grocer'
"""

SIMILAR_NAMES = f"""
WITH words AS (
    SELECT source, name, len({NAME_WORDS}) AS size, unnest({NAME_WORDS}) AS word
    FROM (SELECT DISTINCT source, name FROM {BOTH_SHOPS})
), pairs AS (
    SELECT m.name AS market_name, g.name AS grocer_name, count(*) AS shared, max(m.size + g.size) - count(*) AS either
    FROM words m JOIN words g USING (word) WHERE m.source = 'market' AND g.source = 'grocer' GROUP BY ALL
)
SELECT market_name, grocer_name, shared / either AS similarity FROM pairs WHERE 5 * shared >= 4 * either
"""
