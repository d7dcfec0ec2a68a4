SELECT query_id, town, unnest(regexp_extract_all(lower(text), '[^ \t\n\v\f\r,-]+')) AS token FROM search_queries
