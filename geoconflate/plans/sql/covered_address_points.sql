-- uses: district_edges
WITH sides AS (
    SELECT *, (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1) AS side
    FROM (SELECT DISTINCT lon, lat FROM addresses)
    JOIN district_edges ON lat >= least(y1, y2) AND lat <= greatest(y1, y2)
)
SELECT lon, lat, district FROM sides
GROUP BY lon, lat, polygon, district
HAVING bool_or(side = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2))
    OR count(*) FILTER ((y1 > lat) != (y2 > lat) AND (side > 0) = (y2 > y1)) % 2 = 1
