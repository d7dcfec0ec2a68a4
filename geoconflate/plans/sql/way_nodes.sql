SELECT parent_id AS way_id, seq, member_id AS node_id, lon, lat
FROM map_members LEFT JOIN map_nodes ON id = member_id WHERE parent_type = 'way' AND member_type = 'node'
