"""DuckDB reference queries for the rows the models must score and the baselines they must beat."""

from shelftrail.plans.sql import (
    DAILY,
    TOP_CATEGORY,
    URL,
    lower_median,
    priced_observations,
)

_HELD_OUT = "md5(url) < '3'"

_LABELLED_PRODUCTS = f"""(
    SELECT {URL} AS url, nullif({TOP_CATEGORY}, '') AS label FROM market_prices
    WHERE url IS NOT NULL AND name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY created_at DESC, name, label) = 1
)"""

PRODUCTS_TO_CLASSIFY = (
    f"SELECT * FROM {_LABELLED_PRODUCTS} WHERE {_HELD_OUT} OR label IS NULL"
)

MAJORITY_TRAINING_LABEL = (
    f"SELECT mode(label) FROM {_LABELLED_PRODUCTS} WHERE NOT {_HELD_OUT}"
)

_PRICED_PRODUCTS = f"(SELECT url, {lower_median('price')} AS price FROM {priced_observations()} GROUP BY url)"

PRODUCTS_TO_PRICE = f"SELECT * FROM {_PRICED_PRODUCTS} WHERE {_HELD_OUT}"

MEDIAN_TRAINING_PRICE = (
    f"SELECT median(price) FROM {_PRICED_PRODUCTS} WHERE NOT {_HELD_OUT}"
)

PAIRS_TO_SCORE = "SELECT pair_id, is_match FROM match_labels WHERE pair_id % 5 = 0 OR is_match IS NULL"

DAYS_TO_FORECAST = f"""
WITH daily AS (
    SELECT *, max(day) OVER () - 6 AS start FROM {DAILY}
), wanted AS (
    SELECT url, start + CAST(unnest(range(7)) AS INTEGER) AS day, arg_max(price, daily.day) AS last_price
    FROM daily WHERE daily.day < start GROUP BY url, start
    HAVING count(*) >= 10 AND max(daily.day) >= start - 14
)
SELECT url, day, last_price, price AS actual FROM wanted LEFT JOIN daily USING (url, day)
"""

PRICE_BEHAVIOUR = f"""
SELECT url, avg(CAST(step > 0 AS INTEGER)) AS rise_share, avg(CAST(step < 0 AS INTEGER)) AS fall_share,
    count(*) FILTER (prev_price > price) / count(*) AS promo_share
FROM (SELECT *, price - lag(price) OVER (PARTITION BY url ORDER BY day) AS step FROM {DAILY})
GROUP BY url HAVING count(*) >= 10
"""
