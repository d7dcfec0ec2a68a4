-- uses: newest_settled_queries AS search_queries, geocode_queries
SELECT query_id AS user_id, coalesce(rank, 0) AS rank, event_id, text, title, lat, lon
FROM search_queries LEFT JOIN geocode_queries USING (query_id)
