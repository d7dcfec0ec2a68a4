-- uses: named_roads, way_nodes
SELECT way_id, name, lon AS x1, lat AS y1, lead(lon) OVER along AS x2, lead(lat) OVER along AS y2
FROM named_roads JOIN way_nodes USING (way_id)
WINDOW along AS (PARTITION BY way_id ORDER BY seq)
QUALIFY x1 IS NOT NULL AND x2 IS NOT NULL
