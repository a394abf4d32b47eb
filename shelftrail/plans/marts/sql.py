"""DuckDB reference queries that define the expected output of the mart jobs."""

from shelftrail.plans.sql import (
    BOTH_SHOPS,
    DAY,
    FEED_PRICE,
    VALID_FEED_ROWS,
    REPAIRED_TIME,
    URL,
)

MIDNIGHT = f"CAST(epoch({DAY}) AS BIGINT)"
SECOND = "CAST(epoch(date_trunc('second', created_at)) AS BIGINT)"
FACT_COLUMNS = "dateid_url_hash, date_id, url_hash, price, brand_hash, category_hash"
HAS_DIMENSIONS = "brand_hash IS NOT NULL AND category_hash IS NOT NULL"


def with_fact_keys(relation: str, date_id: str) -> str:
    """Build a subquery that adds the fact keys to a relation with the ``BOTH_SHOPS`` schema."""
    return f"""(
        SELECT *, {URL} AS url, {date_id} AS date_id, md5(url) AS url_hash,
            md5(date_id || '-' || coalesce(url, '')) AS dateid_url_hash,
            md5(trim(brand, ' ')) AS brand_hash, md5(trim(path, ' ')) AS category_hash
        FROM {relation}
    )"""


def latest_per_fact_key(
    relation: str, date_id: str, partition_by: str = "source"
) -> str:
    """Build a subquery that selects the latest row with a non-null URL and price per fact key."""
    return f"""(
        SELECT * FROM {with_fact_keys(relation, date_id)} WHERE url IS NOT NULL AND price IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {partition_by}, dateid_url_hash
            ORDER BY created_at DESC, price, brand_hash, category_hash, stock_status
        ) = 1
    )"""


_MARKET = f"(SELECT * FROM {BOTH_SHOPS} WHERE source = 'market')"
_LATEST_DAY = f"(SELECT * FROM {_MARKET} QUALIFY {DAY} = max({DAY}) OVER ())"
_RUN_SNAPSHOTS = f"""(
    SELECT * FROM {BOTH_SHOPS}
    JOIN (VALUES (1, TIMESTAMP '2024-11-30 12:00:00'), (2, TIMESTAMP '2024-12-01'), (3, NULL)) runs (run_no, started)
        ON coalesce(loaded_at < started, true)
    QUALIFY {DAY} = max({DAY}) OVER (PARTITION BY source, run_no)
)"""
_INSERTED_FACTS = f"""(
    SELECT * FROM {latest_per_fact_key(_RUN_SNAPSHOTS, SECOND, "source, run_no")} WHERE {HAS_DIMENSIONS}
    QUALIFY run_no = min(run_no) OVER (PARTITION BY source, dateid_url_hash)
)"""
_VIEW_COLUMNS = "url, date_id, url_hash, price, brand_hash, category_hash, created_at, dateid_url_hash"

LATEST_DAY_PRICES = (
    f"SELECT {_VIEW_COLUMNS} FROM {latest_per_fact_key(_LATEST_DAY, MIDNIGHT)}"
)

LATEST_DAY_PRICES_BY_SECOND = (
    f"SELECT {_VIEW_COLUMNS} FROM {latest_per_fact_key(_LATEST_DAY, SECOND)}"
)

MARKET_FACT = (
    f"SELECT {FACT_COLUMNS}, run_no FROM {_INSERTED_FACTS} WHERE source = 'market'"
)

GROCER_FACT = f"""
SELECT {FACT_COLUMNS}, trim(brand, ' ') AS brand, trim(path, ' ') AS category, run_no
FROM {_INSERTED_FACTS} WHERE source = 'grocer'
"""

BRAND_DIMENSIONS = f"""
SELECT source, md5(trim(brand, ' ')) AS brand_hash, trim(brand, ' ') AS brand, min(run_no) AS run_no
FROM {_RUN_SNAPSHOTS} WHERE item_url IS NOT NULL AND brand IS NOT NULL GROUP BY ALL
"""

CATEGORY_DIMENSIONS = f"""
SELECT source, md5(category) AS category_hash, category,
    {", ".join(f"split_part(category, '/', {level}) AS category_{level}" for level in range(1, 6))},
    min(run_no) AS run_no
FROM (SELECT source, run_no, trim(path, ' ') AS category FROM {_RUN_SNAPSHOTS} WHERE item_url IS NOT NULL)
WHERE category IS NOT NULL GROUP BY ALL
"""

UNIFIED_FACT = f"""
SELECT source, date_id, url_hash, price, brand_hash, category_hash, stock_status
FROM {latest_per_fact_key(BOTH_SHOPS, MIDNIGHT)} WHERE {HAS_DIMENSIONS}
"""

_PRICED = f"(SELECT * FROM {BOTH_SHOPS} WHERE price > 0 AND created_at >= TIMESTAMP '2020-01-01')"

PRODUCT_PRICE_RANGES = f"""
SELECT source, url_hash, count(*) AS days, min(price) AS min_price, max(price) AS max_price,
    arg_max(price, date_id) AS last_price
FROM {latest_per_fact_key(_PRICED, MIDNIGHT)} WHERE {HAS_DIMENSIONS} GROUP BY ALL
"""

CALENDAR_ACTIVITY = f"""
SELECT CAST(epoch(d) AS BIGINT) AS date_id, CAST(d AS DATE) AS date_value, CAST(year(d) AS INTEGER) AS year_no,
    CAST(quarter(d) AS INTEGER) AS qtr_no, 'QTR' || quarter(d) AS qtr_name, CAST(month(d) AS INTEGER) AS month_no,
    strftime(d, '%b') AS month_name, strftime(d, '%b %Y') AS month_year, CAST(week(d) AS INTEGER) AS week_no,
    CAST(day(d) AS INTEGER) AS day_of_year, CAST(dayofweek(d) + 1 AS INTEGER) AS dow_no,
    upper(strftime(d, '%a')) AS day_name, CAST(isodow(d) > 5 AS INTEGER) AS is_weekend,
    count(source) AS observations, count(DISTINCT source) AS shops
FROM (
    SELECT unnest(generate_series(TIMESTAMP '2020-01-01', coalesce(max(created_at), '2020-01-01'), INTERVAL 1 DAY)) AS d
    FROM {BOTH_SHOPS}
)
LEFT JOIN {BOTH_SHOPS} ON {DAY} = CAST(d AS DATE) GROUP BY d
"""

MERGED_DAILY_PRICES = f"""
WITH sides AS (
    SELECT false AS is_update, {URL} AS url, created_at, price FROM market_prices
    WHERE item_url IS NOT NULL AND price IS NOT NULL
    UNION ALL SELECT true, * FROM {VALID_FEED_ROWS}
)
SELECT {MIDNIGHT} AS date_id, url, price, created_at,
    CASE WHEN NOT is_update THEN 'kept' WHEN bool_and(is_update) OVER (PARTITION BY {DAY}, url) THEN 'inserted'
        ELSE 'updated' END AS action
FROM sides QUALIFY row_number() OVER (PARTITION BY {DAY}, url ORDER BY created_at DESC, is_update, price) = 1
"""

ENRICHED_FEED_FACT = f"""
WITH typed AS (
    SELECT {URL} AS url, {REPAIRED_TIME} AS created_at, {FEED_PRICE} AS price, trim(brand, ' ') AS brand,
        trim(category, ' ') AS category
    FROM market_feed
), kept AS (
    SELECT * FROM typed WHERE url IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {DAY}, url ORDER BY created_at DESC, price, brand, category) = 1
)
SELECT {MIDNIGHT} AS date_id, md5(url) AS url_hash, price, brand, category, split_part(category, '/', 1) AS category_1,
    CASE WHEN {DAY} BETWEEN '2020-01-01' AND '2024-11-30' THEN strftime(created_at, '%b %Y') END AS month_year
FROM kept WHERE brand IS NOT NULL AND category IS NOT NULL
"""

_DIMENSION_COLUMNS = [
    ("dim_brands", "brand_hash"),
    ("dim_brands", "brand"),
    ("dim_categories", "category_hash"),
    ("dim_categories", "category"),
]
_FACT_KEYS = [
    ("fact", name)
    for name in (
        "dateid_url_hash",
        "date_id",
        "url_hash",
        "brand_hash",
        "category_hash",
    )
]
_TESTS = [
    *(
        f"SELECT '{t}', '{c}', 'not_null', count(*) - count({c}) FROM {t}"
        for t, c in _FACT_KEYS + _DIMENSION_COLUMNS
    ),
    *(
        f"SELECT '{t}', '{c}', 'unique', count(*) FROM (SELECT {c} FROM {t} GROUP BY {c} HAVING count({c}) > 1)"
        for t, c in _FACT_KEYS[:1] + _DIMENSION_COLUMNS
    ),
    *(
        f"SELECT 'fact', '{c}', 'relationships', count({c}) FROM fact ANTI JOIN {parent} USING ({c})"
        for parent, c in (
            ("dim_dates", "date_id"),
            ("dim_brands", "brand_hash"),
            ("dim_categories", "category_hash"),
        )
    ),
]

CANDIDATE_TEST_REPORT = f"""
WITH fact AS {with_fact_keys(_MARKET, MIDNIGHT)},
snapshot AS (SELECT * FROM {with_fact_keys(_LATEST_DAY, MIDNIGHT)} WHERE url IS NOT NULL),
dim_brands AS (SELECT DISTINCT brand_hash, trim(brand, ' ') AS brand FROM snapshot),
dim_categories AS (SELECT DISTINCT category_hash, trim(category, ' ') AS category FROM snapshot),
dim_dates AS (
    SELECT CAST(epoch(d) AS BIGINT) AS date_id
    FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2024-11-30', INTERVAL 1 DAY) days (d)
)
SELECT *, failures = 0 AS passed FROM ({" UNION ALL ".join(_TESTS)}) tests (table_name, column_name, test, failures)
"""

PRODUCT_DIMENSION = f"""
WITH sightings AS (
    SELECT *, CASE WHEN created_at >= TIMESTAMP '2020-01-01' THEN created_at END AS seen
    FROM {with_fact_keys(BOTH_SHOPS, MIDNIGHT)} WHERE url IS NOT NULL
)
SELECT url_hash, source, url, name, sku, brand_hash, category_hash, min(seen) OVER product AS first_seen,
    seen AS last_seen, count(*) OVER product AS observations
FROM sightings WINDOW product AS (PARTITION BY source, url)
QUALIFY row_number() OVER (
    PARTITION BY source, url ORDER BY seen DESC, name DESC, sku DESC, trim(brand, ' ') DESC, trim(path, ' ') DESC
) = 1
"""

MONTHLY_CATEGORY_FIGURES = f"""
SELECT source,
    CASE WHEN {DAY} BETWEEN '2020-01-01' AND '2024-11-30' THEN strftime(created_at, '%b %Y') ELSE 'none' END
        AS month_year,
    split_part(trim(path, ' '), '/', 1) AS category_1, count(*) AS facts, count(DISTINCT url) AS urls,
    count(DISTINCT trim(brand, ' ')) AS brands, CAST(sum(price) AS BIGINT) AS price_sum
FROM {latest_per_fact_key(BOTH_SHOPS, SECOND)} WHERE {HAS_DIMENSIONS} GROUP BY ALL
"""

LOAD_OUTCOMES = f"""
WITH judged AS (
    SELECT source, {DAY} AS day, {URL} AS url, CASE
        WHEN item_url IS NULL THEN 'no_url' WHEN price IS NULL THEN 'no_price'
        WHEN max({DAY}) OVER (PARTITION BY source ORDER BY loaded_at) > {DAY} THEN 'not_newest'
        WHEN brand IS NULL THEN 'no_brand' WHEN path IS NULL THEN 'no_category' ELSE 'eligible' END AS outcome
    FROM {BOTH_SHOPS}
)
SELECT source, day, outcome, count(*) AS row_count, count(DISTINCT url) AS urls,
    count(DISTINCT url) FILTER (NOT is_kept) AS lost_urls
FROM (SELECT *, bool_or(outcome = 'eligible') OVER (PARTITION BY source, day, url) AS is_kept FROM judged) GROUP BY ALL
"""
