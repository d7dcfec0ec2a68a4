-- uses: clean_addresses, homonym_streets
WITH overrides AS (
    SELECT DISTINCT street, district, district_ref FROM curated_rules
    WHERE kind = 'override' AND district_ref IS NOT NULL
)
SELECT hash, street, number, lon, lat, coalesce(district_ref, district) AS district
FROM clean_addresses SEMI JOIN homonym_streets USING (street) LEFT JOIN overrides USING (street, district)
UNION ALL
SELECT hash, street, number, lon, lat, NULL FROM clean_addresses ANTI JOIN homonym_streets USING (street)
