WITH fields AS (
    SELECT town, street_key, unnest([alt.name, alt.name_ru, alt.name_en, alt.old_name]) AS text,
           unnest(['name', 'name_ru', 'name_en', 'old_name']) AS field, unnest([4, 2, 2, 2]) AS weight,
           unnest([1, 2, 3, 4]) AS place
    FROM published_streets
), tokens AS (
    SELECT DISTINCT * EXCLUDE (text), unnest(regexp_extract_all(lower(text), '[^ \t\n\v\f\r,-]+')) AS token FROM fields
)
SELECT town, street_key, token, list(field ORDER BY place) AS fields, sum(weight)::INT AS weight
FROM tokens GROUP BY ALL
