-- uses: way_nodes, district_edges
WITH starts AS (
    SELECT way_id, min_by(lon, seq) AS lon, min_by(lat, seq) AS lat FROM way_nodes WHERE lon IS NOT NULL GROUP BY way_id
), sides AS (
    SELECT *, (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1) AS side
    FROM starts JOIN district_edges ON lat >= least(y1, y2) AND lat <= greatest(y1, y2)
)
SELECT DISTINCT way_id, district FROM sides GROUP BY way_id, polygon, district
HAVING bool_or(side = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2))
    OR count(*) FILTER ((y1 > lat) != (y2 > lat) AND (side > 0) = (y2 > y1)) % 2 = 1
