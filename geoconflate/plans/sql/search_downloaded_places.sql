-- uses: layer_places, record_places
WITH typed AS (
    SELECT query_id, lower(translate(text, '.*+?^${}()|[]\', '')) AS start FROM search_queries WHERE town IS NULL
), places AS (SELECT title, lat, lon FROM layer_places UNION ALL SELECT title, lat, lon FROM record_places)
SELECT query_id, title, lat, lon FROM typed JOIN places ON start != '' AND starts_with(lower(title), start)
