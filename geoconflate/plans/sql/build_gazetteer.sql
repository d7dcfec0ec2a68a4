-- uses: conflate_addresses, street_dictionary
WITH mended AS (
    SELECT * REPLACE (nullif(regexp_replace(district, '\x{FFFD}\x{FFFD}', 'а'), '') AS district)
    FROM conflate_addresses WHERE street != ''
), keyed AS (SELECT *, street || coalesce(' (' || district || ')', '') AS street_key FROM mended),
alts AS (
    SELECT street_key, first(street ORDER BY source_street, street) AS name,
           last(district ORDER BY source_street, district) FILTER (district IS NOT NULL) AS district
    FROM keyed GROUP BY street_key
)
SELECT street_key, number, name, name_ru, name_en, old_name, alts.district, lat, lon
FROM keyed JOIN alts USING (street_key) JOIN street_dictionary ON street_dictionary.street = name
QUALIFY row_number() OVER (
    PARTITION BY street_key, number ORDER BY source_street DESC, hash DESC NULLS LAST, lat DESC, lon DESC) = 1
