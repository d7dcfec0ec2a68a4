-- uses: build_gazetteer
SELECT 'renames' AS stage, count(*) AS row_count FROM prepare_renames
UNION ALL SELECT 'map_names', count(*) FROM map_street_names
UNION ALL SELECT 'located', count(*) FROM locate_addresses
UNION ALL SELECT 'rejected', count(*) FROM rejected_addresses
UNION ALL SELECT 'homonyms', count(*) FROM homonym_streets
UNION ALL SELECT 'qualified', count(*) FROM qualify_addresses
UNION ALL SELECT 'matches', count(*) FROM match_cascade
UNION ALL SELECT 'updated', count(*) FROM conflate_addresses
UNION ALL SELECT 'streets', count(*) FROM export_street_names
UNION ALL SELECT 'gazetteer', count(DISTINCT street_key) FROM build_gazetteer
