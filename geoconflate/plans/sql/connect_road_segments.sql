-- uses: named_roads, way_nodes, road_segments
WITH RECURSIVE listed AS (SELECT * FROM named_roads JOIN way_nodes USING (way_id)),
links AS MATERIALIZED (SELECT DISTINCT a.way_id, b.way_id AS other FROM listed a JOIN listed b USING (name, node_id)),
reached AS (
    SELECT way_id AS seed, way_id FROM named_roads UNION SELECT seed, other FROM reached JOIN links USING (way_id)
)
SELECT first_way_id, name, count(DISTINCT way_id) AS way_count,
       coalesce(sum(12742000 * asin(sqrt(sin(radians(y2 - y1) / 2) ^ 2
           + cos(radians(y1)) * cos(radians(y2)) * sin(radians(x2 - x1) / 2) ^ 2))), 0) AS length_m
FROM (SELECT way_id, min(seed) AS first_way_id FROM reached GROUP BY way_id)
JOIN named_roads USING (way_id) LEFT JOIN road_segments USING (way_id, name)
GROUP BY ALL
