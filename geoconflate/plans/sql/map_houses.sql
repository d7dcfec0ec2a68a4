-- uses: way_nodes
WITH placed AS (
    SELECT 'node' AS kind, id, tags, lon, lat FROM map_nodes
    UNION ALL
    SELECT 'way', id, any_value(tags), (min(lon) + max(lon)) / 2, (min(lat) + max(lat)) / 2
    FROM map_ways JOIN way_nodes ON way_id = id WHERE lon IS NOT NULL GROUP BY id
)
SELECT kind, id, coalesce(nullif(tags['addr:street'], ''), (
    SELECT min(nullif(r.tags['name'], ''))
    FROM map_members m JOIN map_relations r ON m.parent_type = 'relation' AND r.id = m.parent_id
    WHERE r.tags['type'] = 'associatedStreet' AND m.member_type = p.kind AND m.member_id = p.id
)) AS street, tags['addr:housenumber'] AS number, lon, lat
FROM placed p WHERE tags['addr:housenumber'] != ''
