-- uses: gazetteer_places
SELECT query_id, title IS NOT NULL AS found, lat, lon
FROM search_queries q LEFT JOIN gazetteer_places p ON p.town = q.town AND p.title = nullif(q.text, '')
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY street_key DESC) = 1
