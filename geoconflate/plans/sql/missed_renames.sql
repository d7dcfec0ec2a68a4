-- uses: clean_addresses, homonym_streets, match_cascade, prepare_renames, way_districts
WITH told AS (
    SELECT district, tags['old_name'] AS old_name, tags['name'] AS new_name, count(*) AS road_count
    FROM map_ways JOIN way_districts ON way_id = id
    WHERE list_contains(map_keys(tags), 'highway') AND old_name != '' AND new_name != '' AND old_name != new_name
    GROUP BY ALL
), matched AS (
    SELECT a.street, a.district
    FROM clean_addresses a LEFT JOIN homonym_streets h ON h.street = a.street
    LEFT JOIN (FROM curated_rules WHERE kind = 'override' AND district_ref IS NOT NULL) o
        ON o.street = h.street AND o.district = a.district
    JOIN match_cascade m ON m.oa_name = a.street
    WHERE m.district IS NULL OR h.street IS NOT NULL AND m.district = coalesce(o.district_ref, a.district)
), left_behind AS (
    SELECT district, street AS old_name, count(*) AS address_count
    FROM clean_addresses ANTI JOIN matched USING (street, district) GROUP BY ALL
)
SELECT district, old_name, new_name, road_count, address_count,
       EXISTS (FROM prepare_renames r WHERE r.district = told.district AND r.name = told.new_name) AS in_register
FROM told JOIN left_behind USING (district, old_name)
