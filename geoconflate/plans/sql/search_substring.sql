SELECT query_id, street_key FROM search_queries JOIN published_streets USING (town)
WHERE contains(upper(street_key), upper(text))
