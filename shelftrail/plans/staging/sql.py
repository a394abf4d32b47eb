"""DuckDB reference queries that define the expected results of the feed file reports."""

from shelftrail.plans.sql import FEED_TIME, URL

FEED_FILES = r"""(
    SELECT *, split_part(file_name, '-', 1) AS file_date,
        CASE WHEN len([e FOR e IN elements IF json_type(e) = 'OBJECT']) = len(elements) THEN elements END AS records
    FROM (
        SELECT *, split_part(file_path, '/', 1) AS source, split_part(file_path, '/', 2) AS file_name,
            CASE WHEN json_valid(content) THEN
                CASE WHEN json_type(content) = 'ARRAY' THEN json_extract(content, '$[*]') END
            END AS elements
        FROM feed_files WHERE regexp_full_match(file_path, '[^/]*/[^/]*\.json')
    )
)"""

FEED_RECORDS = f"(SELECT source, file_path, file_date, modified_at, unnest(records) AS r FROM {FEED_FILES})"

FILE_INVENTORY = f"""
SELECT source, file_date, count(*) AS files, CAST(sum(strlen(content)) AS BIGINT) AS total_bytes,
    count(*) FILTER (content = '') AS empty_files, min(file_name) AS first_file, max(file_name) AS last_file,
    max(modified_at) AS last_modified
FROM {FEED_FILES} GROUP BY ALL
"""

FIELD_PROFILE = f"""
WITH records AS (SELECT *, count(*) OVER (PARTITION BY source) AS total FROM {FEED_RECORDS}),
fields AS (
    SELECT *, lower(json_type(r, '/' || field)) AS kind FROM (SELECT *, unnest(json_keys(r)) AS field FROM records)
)
SELECT source, field,
    CASE WHEN kind = 'varchar' THEN 'string' WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
        ELSE kind END AS json_type,
    count(*) AS records, count(*) / max(total) AS share, count(DISTINCT file_path) AS files,
    min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM fields GROUP BY ALL
"""

_EXACT_PRICE = (
    r"try_cast(regexp_extract(trim(price, ' '), '^\d{1,9}(\.\d*)?$') AS DECIMAL(12, 2))"
)

CURRENT_FEED_PRICES = f"""
WITH raw AS (
    SELECT source, file_path, r ->> 'item_url' AS item_url, r ->> 'name' AS name, r ->> 'price' AS price,
        r ->> 'created_at' AS created_at
    FROM {FEED_RECORDS}
), typed AS (
    SELECT source, {URL} AS url, name, {_EXACT_PRICE} AS price, {FEED_TIME} AS created_at, file_path FROM raw
)
SELECT * FROM typed WHERE url IS NOT NULL AND price > 0 AND created_at >= TIMESTAMP '2020-01-01'
QUALIFY row_number() OVER (PARTITION BY source, url ORDER BY created_at DESC, price, name, file_path) = 1
"""
