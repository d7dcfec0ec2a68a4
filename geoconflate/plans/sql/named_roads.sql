SELECT id AS way_id, tags['name'] AS name FROM map_ways
WHERE list_contains(map_keys(tags), 'highway') AND tags['name'] != ''
