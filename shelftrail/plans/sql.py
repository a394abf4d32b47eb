"""Shared SQL fragments for the DuckDB reference queries that define each job's expected result."""

URL = "lower(trim(item_url, ' '))"
DAY = "CAST(created_at AS DATE)"
TOP_CATEGORY = "coalesce(trim(split_part(category, '/', 1), ' '), '')"
FILE_DATE = "split_part(file_name, '-', 1)"
NAME_WORDS = "list_sort(list_distinct([lower(w) FOR w IN regexp_extract_all(name, '[A-Za-z0-9]+')]))"

FEED_TIME = r"""CASE WHEN regexp_full_match(trim(created_at, ' '), '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    THEN try_cast(trim(created_at, ' ') AS TIMESTAMP) END"""
REPAIRED_TIME = f"coalesce({FEED_TIME}, TIMESTAMP '2001-01-01 01:01:01')"
FEED_PRICE = (
    r"try_cast(regexp_extract(trim(price, ' '), '^(\d{1,9})(\.\d*)?$', 1) AS INTEGER)"
)

BOTH_SHOPS = """(
    SELECT 'market' AS source, category AS path, * FROM market_prices
    UNION ALL BY NAME SELECT 'grocer' AS source, category_hierarchy AS path, * FROM grocer_prices
)"""

VALID_FEED_ROWS = f"""(
    SELECT * FROM (SELECT {URL} AS url, {FEED_TIME} AS created_at, {FEED_PRICE} AS price FROM market_feed)
    WHERE url IS NOT NULL AND created_at IS NOT NULL AND price IS NOT NULL
)"""


def priced_observations(table: str = "market_prices") -> str:
    """Return a subquery that selects rows with a URL, a positive price and a valid timestamp."""
    return f"""(
        SELECT *, {URL} AS url, {DAY} AS day, {TOP_CATEGORY} AS top_category FROM {table}
        WHERE item_url IS NOT NULL AND price > 0 AND created_at >= TIMESTAMP '2020-01-01'
    )"""


def lower_median(value: str) -> str:
    """Return an aggregate expression for the lower median of ``value``."""
    return f"list_sort(list({value}))[(count({value}) + 1) // 2]"


DAILY = f"""(
    SELECT url, day, price, prev_price FROM {priced_observations()}
    QUALIFY row_number() OVER (PARTITION BY url, day ORDER BY created_at DESC, price, prev_price DESC NULLS LAST) = 1
)"""
