"""DuckDB reference queries that define the expected output of the JSON extraction."""

GROCER_BODIES = """(
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body, '$.products') = 'ARRAY' THEN body END END AS doc
    FROM grocer_responses
)"""

GROCER_ELEMENTS = f"""(
    SELECT response_id, fetched_at, unnest(items) AS p, CAST(generate_subscripts(items, 1) AS INTEGER) AS position
    FROM (SELECT *, json_extract(doc, '$.products[*]') AS items FROM {GROCER_BODIES})
)"""

GROCER_PRODUCT_RECORDS = f"""
SELECT response_id, position, fetched_at AS created_at, p ->> 'id' AS source_id, p ->> 'ean' AS sku,
    p ->> '$.category[0].name' AS category, p ->> 'name' AS name, p ->> '$.brand.name' AS brand,
    p ->> 'size' AS item_size,
    CASE WHEN (p ->> 'price') IS NULL THEN '00' ELSE
        regexp_extract(regexp_replace(nullif(p ->> '$.price.formattedValue', ''), '[^0-9|.]', '', 'g'), '^[0-9]*')
    END AS price,
    p ->> 'type' AS item_type,
    CASE WHEN (p ->> 'stock') IS NULL THEN 'outOfStock' ELSE p ->> '$.stock.stockLevelStatus' END AS stock_status,
    CASE WHEN (p ->> 'stock') IS NULL THEN '0' ELSE p ->> '$.stock.value' END AS no_of_stock,
    p ->> 'productCategoriesHearchi' AS category_hierarchy,
    'https://grocer.example' || nullif(p ->> '$.links.productUrl.href', '') AS item_url,
    p ->> 'productOrigin' AS origin, p ->> 'supplier' AS supplier, p ->> 'type' AS type,
    CASE WHEN (p ->> 'availability') IS NULL THEN false
        ELSE CAST(p ->> '$.availability.isAvailable' AS BOOLEAN) END AS availability_status,
    CASE WHEN (p ->> 'availability') IS NULL THEN 0
        ELSE CAST(p ->> '$.availability.max' AS BIGINT) END AS availability_max
FROM {GROCER_ELEMENTS}
"""
