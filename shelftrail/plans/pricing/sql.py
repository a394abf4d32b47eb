"""DuckDB reference queries for the pricing jobs: expected results and exact baselines for estimates."""

from shelftrail.plans.sql import (
    BOTH_SHOPS,
    DAILY,
    TOP_CATEGORY,
    URL,
    lower_median,
    priced_observations,
)

_CURRENT_TOP_CATEGORY = f"""(
    SELECT url, first(top_category ORDER BY created_at DESC, top_category) AS top_category FROM {priced_observations()} GROUP BY url
)"""

PRICE_CHANGES = f"""
WITH steps AS (
    SELECT url, day, price, lag(day) OVER w AS previous_day, lag(price) OVER w AS previous_price,
        min(day) OVER w AS first_day
    FROM {DAILY} WINDOW w AS (PARTITION BY url ORDER BY day)
)
SELECT * EXCLUDE (first_day), price - previous_price AS change,
    100 * CAST(change AS DOUBLE) / previous_price AS change_pct,
    CAST(day - coalesce(lag(day) OVER (PARTITION BY url ORDER BY day), first_day) AS INTEGER) AS days_held
FROM steps WHERE price <> previous_price
"""

VALIDITY_PERIODS = f"""
WITH days AS (
    SELECT * FROM (
        SELECT url, day, created_at, price, trim(brand, ' ') AS brand, trim(category, ' ') AS category FROM {priced_observations()}
    ) QUALIFY row_number() OVER (PARTITION BY url, day ORDER BY created_at DESC, price, brand, category) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY day)
        - row_number() OVER (PARTITION BY url, price, brand, category ORDER BY day) AS island
    FROM days
), periods AS (
    SELECT url, price, brand, category, island, min(day) AS valid_from, count(*) AS days_seen FROM islands GROUP BY ALL
)
SELECT url, valid_from, lead(valid_from) OVER w AS valid_to, CAST(row_number() OVER w AS INTEGER) AS version,
    price, brand, category, days_seen, lead(valid_from) OVER w IS NULL AS is_current
FROM periods WINDOW w AS (PARTITION BY url ORDER BY valid_from)
"""

PRICE_GRID = f"""
WITH carried AS (
    SELECT url, price, day AS observed_on, max(day) OVER () AS newest, CAST(unnest(range(8)) AS INTEGER) AS age_days
    FROM {DAILY}
)
SELECT url, observed_on + age_days AS day, price, observed_on, age_days FROM carried WHERE day <= newest
QUALIFY row_number() OVER (PARTITION BY url, day ORDER BY age_days) = 1
"""

ROLLING_STATS = f"""
WITH daily AS {DAILY}
SELECT d.url, d.day, d.price, avg(e.price) FILTER (d.day - e.day < 7) AS avg_7d, min(e.price) AS low_30d,
    max(e.price) AS high_30d, count(*) AS days_30d,
    coalesce(d.price < min(e.price) FILTER (e.day < d.day), false) AS new_low
FROM daily d JOIN daily e ON d.url = e.url AND d.day - e.day BETWEEN 0 AND 29 GROUP BY d.url, d.day, d.price
"""

DISCOUNT_CLASSIFICATIONS = f"""
WITH daily AS {DAILY}
SELECT d.url, d.day, d.price, d.prev_price, 100 * CAST(d.prev_price - d.price AS DOUBLE) / d.prev_price AS claimed_pct,
    min(e.price) AS prior_low, max(e.price) AS prior_high,
    CASE WHEN prior_low IS NULL THEN 'no_history' WHEN d.prev_price > prior_high THEN 'inflated'
        WHEN d.price > prior_low THEN 'not_lowest' ELSE 'genuine' END AS verdict
FROM daily d LEFT JOIN daily e ON d.url = e.url AND e.day < d.day AND e.day >= d.day - 30
WHERE d.prev_price > d.price GROUP BY d.url, d.day, d.price, d.prev_price
"""

TOP_MOVERS = f"""
WITH daily AS {DAILY},
earlier AS (
    SELECT url, {lower_median("price")} AS price_before FROM daily
    WHERE day BETWEEN '2024-09-01' AND '2024-09-30' GROUP BY url
), later AS (
    SELECT url, {lower_median("price")} AS price_after FROM daily
    WHERE day BETWEEN '2024-10-01' AND '2024-10-30' GROUP BY url
), moves AS (
    SELECT *, price_after / price_before AS ratio, CASE WHEN ratio > 1 THEN 'up' ELSE 'down' END AS direction
    FROM earlier JOIN later USING (url) JOIN {_CURRENT_TOP_CATEGORY} USING (url) WHERE price_after <> price_before
)
SELECT top_category, direction,
    CAST(row_number() OVER (PARTITION BY top_category, direction ORDER BY ratio * sign(1 - ratio), url) AS INTEGER)
        AS rank,
    url, price_before, price_after, ratio
FROM moves QUALIFY rank <= 10
"""

CHAINED_INDEX = f"""
WITH monthly AS (
    SELECT url, CAST(date_trunc('month', day) AS DATE) AS month, {lower_median("price")} AS price
    FROM {DAILY} GROUP BY 1, 2
), links AS (
    SELECT top_category, m.month, count(*) AS urls, count(p.price) AS matched, geomean(m.price / p.price) AS link
    FROM monthly m JOIN {_CURRENT_TOP_CATEGORY} USING (url)
    LEFT JOIN monthly p ON p.url = m.url AND p.month = m.month - INTERVAL 1 MONTH GROUP BY ALL
)
SELECT *, 100 * product(coalesce(link, 1)) OVER (PARTITION BY top_category ORDER BY month) AS price_index FROM links
"""

CATEGORY_TREE = f"""
WITH latest AS (
    SELECT price, [trim(p, ' ') FOR p IN string_split(category, '/') IF trim(p, ' ') <> ''] AS pieces FROM {priced_observations()}
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY created_at DESC, price, category) = 1
)
SELECT array_to_string(pieces[:depth], '/') AS node, CAST(depth AS INTEGER) AS depth, count(*) AS urls,
    count(*) FILTER (len(pieces) = depth) AS direct_urls, count(DISTINCT pieces[depth + 1]) AS children,
    min(price) AS min_price, {lower_median("price")} AS median_price, max(price) AS max_price
FROM (SELECT *, generate_subscripts(pieces, 1) AS depth FROM latest) GROUP BY 1, 2
"""

MONTHLY_BRAND_ROLLUP = f"""
WITH days AS (
    SELECT url, day, price, top_category, coalesce(trim(brand, ' '), '') AS maker, strftime(day, '%Y-%m') AS period
    FROM {priced_observations()} WHERE day <= '2024-11-30'
    QUALIFY row_number() OVER (PARTITION BY url, day ORDER BY created_at DESC, price, top_category, maker) = 1
)
SELECT CAST(level AS INTEGER) AS level, CASE WHEN level >= 1 THEN period ELSE 'ALL' END AS month,
    CASE WHEN level >= 2 THEN top_category ELSE 'ALL' END AS top_category,
    CASE WHEN level = 3 THEN maker ELSE 'ALL' END AS brand, count(*) AS product_days, count(DISTINCT url) AS urls,
    avg(price) AS avg_price, avg(price) FILTER (isodow(day) > 5) AS weekend_avg_price, min(price) AS min_price,
    max(price) AS max_price
FROM (SELECT *, unnest(range(4)) AS level FROM days) GROUP BY 1, 2, 3, 4
"""

BASKET_COST = f"""
WITH offers AS (
    SELECT trim(category, ' ') AS shelf, day, price FROM {priced_observations("grocer_prices")}
    WHERE category IS NOT NULL AND stock_status IN ('inStock', 'lowStock')
    QUALIFY row_number() OVER (PARTITION BY shelf, url, day ORDER BY created_at DESC, price) = 1
), typical AS (SELECT shelf, day AS priced_on, {lower_median("price")} AS price FROM offers GROUP BY 1, 2),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM offers),
basket AS (
    SELECT * FROM days JOIN typical ON priced_on <= day
    QUALIFY priced_on = max(priced_on) OVER (PARTITION BY day, shelf)
)
SELECT day, count(*) AS categories, count(*) FILTER (priced_on < day) AS carried,
    CAST(sum(price) AS BIGINT) AS basket_cost
FROM basket GROUP BY day
"""

CHANGE_FREQUENCY = f"""
SELECT top_category, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS steps,
    count(*) FILTER (price > previous) AS rises, count(*) FILTER (price < previous) AS falls,
    avg(CAST(price <> previous AS INTEGER)) AS change_share
FROM (SELECT *, lag(price) OVER (PARTITION BY url ORDER BY day) AS previous FROM {DAILY})
JOIN {_CURRENT_TOP_CATEGORY} USING (url) WHERE previous IS NOT NULL GROUP BY ALL
"""

PROMOTION_PERIODS = f"""
WITH days AS (
    SELECT *, coalesce(prev_price > price, false) AS is_promoted FROM {DAILY}
), framed AS (
    SELECT *, max(day) FILTER (NOT is_promoted) OVER earlier AS ordinary_day,
        arg_max(price, day) FILTER (NOT is_promoted) OVER earlier AS price_before,
        arg_min(price, day) FILTER (NOT is_promoted) OVER later AS price_after
    FROM days WINDOW earlier AS (PARTITION BY url ORDER BY day), later AS (PARTITION BY url ORDER BY day DESC)
)
SELECT url, min(day) AS first_day, max(day) AS last_day, count(*) AS days_seen, price_before,
    min(price) AS lowest_price, price_after
FROM framed WHERE is_promoted GROUP BY url, ordinary_day, price_before, price_after
"""

EXACT_PRODUCT_COUNTS = f"""
SELECT source, period, count(*) AS row_count, count(DISTINCT {URL}) AS urls
FROM (
    SELECT *, unnest([strftime(created_at, '%Y-%m-%d'), strftime(created_at, '%Y-%m'), 'all']) AS period
    FROM {BOTH_SHOPS} WHERE item_url IS NOT NULL AND created_at >= TIMESTAMP '2020-01-01'
) GROUP BY ALL
"""

PRICES_PER_CATEGORY_MONTH = f"""
SELECT {TOP_CATEGORY} AS top_category, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS row_count,
    list(price) AS prices
FROM market_prices WHERE price > 0 AND created_at >= TIMESTAMP '2020-01-01' GROUP BY ALL
"""

FREQUENT_VALUES = f"""
SELECT column_name, value, count(*) AS estimate, total_rows
FROM (
    SELECT unnest(['item_url', 'sku', 'brand', 'category']) AS column_name, count(*) OVER () AS total_rows,
        unnest([{URL}, trim(sku, ' '), trim(brand, ' '), trim(category, ' ')]) AS value
    FROM market_prices
) WHERE value IS NOT NULL GROUP BY column_name, value, total_rows HAVING 100 * count(*) >= total_rows
"""

WEEKLY_LOG_PRICES = f"""
SELECT source, url, strftime(date_trunc('week', day), '%Y-%m-%d') AS week, ln({lower_median("price")}) AS log_price
FROM (
    SELECT * FROM {priced_observations(BOTH_SHOPS)}
    QUALIFY row_number() OVER (PARTITION BY source, url, day ORDER BY created_at DESC, price) = 1
) GROUP BY 1, 2, 3
"""

LEVEL_SHIFTS = f"""
WITH histories AS (
    SELECT url, list(day ORDER BY day) AS days, list(price ORDER BY day) AS prices FROM {DAILY} GROUP BY url
), splits AS (
    SELECT url, days[cut + 1] AS shift_day, prices, prices[:cut] AS earlier, prices[cut + 1:] AS later
    FROM (SELECT *, unnest(range(5, len(prices) - 4)) AS cut FROM histories)
), levels AS (
    SELECT *, list_sort(earlier)[(len(earlier) + 1) // 2] AS price_before,
        list_sort(later)[(len(later) + 1) // 2] AS price_after, list_sort(prices)[(len(prices) + 1) // 2] AS level
    FROM splits
)
SELECT url, shift_day, price_before, price_after, len(earlier) AS days_before, len(later) AS days_after,
    list_sum([abs(p::BIGINT - price_before) FOR p IN earlier] || [abs(p::BIGINT - price_after) FOR p IN later])::BIGINT
        AS split_cost,
    list_sum([abs(p::BIGINT - level) FOR p IN prices])::BIGINT AS flat_cost
FROM levels QUALIFY row_number() OVER (PARTITION BY url ORDER BY split_cost, shift_day) = 1 AND split_cost < flat_cost
"""
