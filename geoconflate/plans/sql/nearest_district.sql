-- uses: district_edges, covered_address_points
WITH outside AS (
    SELECT hash, street, number, lon, lat FROM addresses ANTI JOIN covered_address_points USING (lon, lat)
    WHERE street IS NOT NULL AND number IS NOT NULL AND abs(lon) <= 180 AND abs(lat) <= 90
), planar AS (
    SELECT lon, lat, district, 111195 * cos(radians(lat)) AS scale,
           (x1 - lon) * scale AS ax, (y1 - lat) * 111195 AS ay, (x2 - x1) * scale AS dx, (y2 - y1) * 111195 AS dy,
           least(1, greatest(0, coalesce(-(ax * dx + ay * dy) / nullif(dx * dx + dy * dy, 0), 0))) AS t
    FROM (SELECT DISTINCT lon, lat FROM outside)
    JOIN district_edges ON lat >= least(y1, y2) - 0.001 AND lat <= greatest(y1, y2) + 0.001
), near AS (
    SELECT lon, lat, district, min(sqrt((ax + t * dx) ^ 2 + (ay + t * dy) ^ 2)) AS distance_m
    FROM planar GROUP BY ALL HAVING distance_m <= 50
), tied AS (SELECT * FROM near QUALIFY distance_m <= min(distance_m) OVER (PARTITION BY lon, lat) + 0.001),
best AS (SELECT * FROM tied QUALIFY row_number() OVER (PARTITION BY lon, lat ORDER BY district) = 1)
SELECT * FROM outside JOIN best USING (lon, lat)
