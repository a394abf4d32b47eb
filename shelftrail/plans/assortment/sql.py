"""DuckDB reference queries that define the expected results of the assortment analyses."""

from shelftrail.plans.sql import BOTH_SHOPS, DAY, URL, priced_observations

_ROWS_WITH_QUANTITY = rf"""(
    SELECT url, day, created_at, price, trim(category, ' ') AS category,
        CASE s.symbol WHEN 'kg' THEN 'g' WHEN 'l' THEN 'ml' ELSE s.symbol END AS unit,
        CAST(coalesce(try_cast(s.packs AS INTEGER), 1) * try_cast(s.amount AS DECIMAL(24, 3))
            * CASE WHEN s.symbol IN ('kg', 'l') THEN 1000 ELSE 1 END AS DOUBLE) AS quantity
    FROM (
        SELECT *, regexp_extract(
            replace(lower(item_size), ' ', ''), '^(?:(\d{{1,6}})x)?(\d{{1,6}}(?:\.\d{{1,3}})?)(g|kg|ml|l|pcs)$',
            ['packs', 'amount', 'symbol']
        ) AS s
        FROM {priced_observations("grocer_prices")}
    ) WHERE quantity > 0
)"""

LOWEST_UNIT_PRICES = f"""
WITH last_sightings AS (
    SELECT {URL} AS url, {DAY} AS last_seen, stock_status FROM grocer_prices
    WHERE item_url IS NOT NULL AND created_at >= TIMESTAMP '2020-01-01'
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY created_at DESC, stock_status) = 1
), on_sale AS (
    SELECT * FROM last_sightings
    WHERE stock_status IS DISTINCT FROM 'outOfStock' AND (SELECT max(last_seen) FROM last_sightings) - last_seen <= 30
), last_priced AS (
    SELECT *, price * CAST(CASE unit WHEN 'pcs' THEN 1 ELSE 1000 END AS DOUBLE) / quantity AS unit_price
    FROM {_ROWS_WITH_QUANTITY} WHERE category IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY created_at DESC, price, quantity, unit, category) = 1
)
SELECT category, unit,
    CAST(row_number() OVER (PARTITION BY category, unit ORDER BY unit_price, url) AS INTEGER) AS rank,
    url, price, quantity, unit_price, last_seen, stock_status
FROM last_priced JOIN on_sale USING (url) QUALIFY rank <= 5
"""

PACK_SIZE_CHANGES = f"""
WITH kept AS (
    SELECT * FROM {_ROWS_WITH_QUANTITY}
    QUALIFY row_number() OVER (PARTITION BY url, unit, day ORDER BY created_at DESC, price, quantity) = 1
)
SELECT url, unit, day, quantity, lag(quantity) OVER w AS previous_quantity, price, lag(price) OVER w AS previous_price,
    (price / quantity) / (previous_price / previous_quantity) AS unit_price_ratio,
    quantity < previous_quantity AND price >= previous_price AS hidden_rise
FROM kept WINDOW w AS (PARTITION BY url, unit ORDER BY day) QUALIFY quantity <> previous_quantity
"""

STOCKOUT_SPELLS = f"""
WITH days AS (
    SELECT {URL} AS url, {DAY} AS day, stock_status = 'outOfStock' AS is_out FROM grocer_prices
    WHERE item_url IS NOT NULL AND stock_status IS NOT NULL AND created_at >= TIMESTAMP '2020-01-01'
    QUALIFY row_number() OVER (PARTITION BY url, day ORDER BY created_at DESC, is_out DESC) = 1
), ahead AS (
    SELECT *, min(day) FILTER (NOT is_out) OVER (PARTITION BY url ORDER BY day DESC) AS back_on FROM days
)
SELECT url, min(day) AS first_day, max(day) AS last_day, count(*) AS days_seen, back_on,
    CAST(back_on - min(day) AS INTEGER) AS days_out
FROM ahead WHERE is_out GROUP BY url, back_on
"""

WEEKLY_CHURN = f"""
WITH products AS (
    SELECT source, {URL} AS url, list(DISTINCT CAST(date_trunc('week', created_at) AS DATE)) AS seen
    FROM {BOTH_SHOPS} WHERE item_url IS NOT NULL AND created_at >= TIMESTAMP '2020-01-01' GROUP BY ALL
), weeks AS (
    SELECT source,
        CAST(unnest(generate_series(min(list_min(seen)), max(list_max(seen)), INTERVAL 7 DAY)) AS DATE) AS week
    FROM products GROUP BY source
), states AS (
    SELECT source, week, list_contains(seen, week) AS is_in, list_contains(seen, week - 7) AS was_in,
        list_min(seen) = week AS is_new
    FROM weeks JOIN products USING (source)
)
SELECT source, week, count(*) FILTER (is_in) AS active, count(*) FILTER (is_new) AS new_urls,
    count(*) FILTER (is_in AND NOT was_in AND NOT is_new) AS returned, count(*) FILTER (was_in AND NOT is_in) AS dropped
FROM states GROUP BY ALL
"""
