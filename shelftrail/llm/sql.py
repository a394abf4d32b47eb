"""DuckDB reference queries that define the expected results of the corpus queries expressible in SQL."""

HIGHEST_INNER_PRODUCTS = """
    with vectors as (
        select distinct vec_id, list_transform(embedding, lambda x: floor(64 * x::double)) as vector
        from embeddings
        where vec_id is not null and len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ),
    scores as (
        select q.vec_id as query_id, c.vec_id, list_inner_product(q.vector, c.vector)::bigint as score
        from vectors q join vectors c on q.vec_id <> c.vec_id
        where q.vec_id % 20 = 0
    )
    select query_id, row_number() over (partition by query_id order by score desc, vec_id)::int as rank, vec_id, score
    from scores
    qualify rank <= 20
"""

PATTERN_MATCH_COUNTS = """
    with matches as (
        select doc_id,
            regexp_extract_all(
                coalesce(text, ''),
                '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)',
                1
            ) as assigned,
            regexp_extract_all(coalesce(text, ''), 'AKIA[A-Z0-9]+') as access_keys,
            regexp_extract_all(coalesce(text, ''), '[0-9a-f]+') as hex_runs
        from documents
    )
    select doc_id,
        len(list_filter(assigned, lambda found: length(found) >= 6)) as n_assign,
        len(list_filter(access_keys, lambda found: length(found) >= 20)) as n_access,
        len(list_filter(hex_runs, lambda found: length(found) >= 24)) as n_hex
    from matches
"""
