-- uses: published_houses
SELECT town, street_key, number, lat, lon
FROM published_streets LEFT JOIN published_houses USING (town, street_key)
WHERE alt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY town, street_key ORDER BY
    CASE WHEN regexp_full_match(number, '0|[1-9][0-9]*') AND try_cast(number AS HUGEINT) < 4294967295
         THEN try_cast(number AS HUGEINT) END NULLS LAST, number) = 1
