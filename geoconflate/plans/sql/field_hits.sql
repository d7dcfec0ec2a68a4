-- uses: token_similarities
WITH fields AS (
    SELECT town, street_key, unnest([alt.name, alt.name_ru, alt.name_en, alt.old_name]) AS text,
           unnest(['name', 'name_ru', 'name_en', 'old_name']) AS field, unnest([4, 2, 2, 2]) AS weight
    FROM published_streets
)
SELECT town, token, street_key, field, weight, similarity FROM fields JOIN token_similarities USING (town, text)
