WITH tagged AS (
    SELECT tags FROM map_ways WHERE list_contains(map_keys(tags), 'highway')
    UNION ALL SELECT tags FROM map_relations WHERE tags['type'] = 'associatedStreet'
)
SELECT DISTINCT tags['name'] AS name, tags['name:ru'] AS name_ru, tags['name:en'] AS name_en,
                tags['old_name'] AS old_name
FROM tagged
