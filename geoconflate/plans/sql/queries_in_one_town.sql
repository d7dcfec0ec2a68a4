SELECT query_id, '' AS town, text FROM search_queries
