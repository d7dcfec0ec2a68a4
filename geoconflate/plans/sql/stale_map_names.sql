-- uses: match_cascade, way_districts
SELECT DISTINCT w.id AS way_id, new_name, oa_name AS map_name
FROM map_ways w JOIN match_cascade m ON m.oa_name = w.tags['name'] LEFT JOIN way_districts c ON c.way_id = w.id
WHERE list_contains(map_keys(w.tags), 'highway') AND new_name != oa_name
  AND (m.district IS NULL OR m.district = c.district)
