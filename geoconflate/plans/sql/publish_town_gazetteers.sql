-- uses: build_gazetteer, boundary_edges
WITH sides AS (
    SELECT *, (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1) AS side
    FROM (SELECT DISTINCT lon, lat FROM build_gazetteer)
    JOIN boundary_edges ON admin_level = '6' AND lat >= least(y1, y2) AND lat <= greatest(y1, y2)
), towns AS (
    SELECT DISTINCT lon, lat, name AS town FROM sides
    GROUP BY lon, lat, polygon, name
    HAVING bool_or(side = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2))
        OR count(*) FILTER ((y1 > lat) != (y2 > lat) AND (side > 0) = (y2 > y1)) % 2 = 1
)
SELECT town, build_gazetteer.* FROM build_gazetteer LEFT JOIN towns USING (lon, lat)
