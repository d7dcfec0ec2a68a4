-- uses: gazetteer_places
WITH typed AS (SELECT query_id, town, lower(translate(text, '.*+?^${}()|[]\', '')) AS start FROM search_queries)
SELECT query_id, title, lat, lon
FROM typed JOIN (SELECT *, lower(title) AS folded FROM gazetteer_places) USING (town)
WHERE start != '' AND starts_with(folded, start)
