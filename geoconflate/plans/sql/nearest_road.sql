-- uses: road_segments
WITH points AS (SELECT hash, street, number, lon, lat FROM addresses WHERE abs(lon) <= 180 AND abs(lat) <= 90),
planar AS (
    SELECT lon, lat, way_id, name, 111195 * cos(radians(lat)) AS scale,
           (x1 - lon) * scale AS ax, (y1 - lat) * 111195 AS ay, (x2 - x1) * scale AS dx, (y2 - y1) * 111195 AS dy,
           least(1, greatest(0, coalesce(-(ax * dx + ay * dy) / nullif(dx * dx + dy * dy, 0), 0))) AS t,
           sqrt((ax + t * dx) ^ 2 + (ay + t * dy) ^ 2) AS metres
    FROM (SELECT DISTINCT lon, lat FROM points)
    JOIN road_segments ON lat >= least(y1, y2) - 0.0005 AND lat <= greatest(y1, y2) + 0.0005
), near AS (
    SELECT lon, lat, way_id, name AS road_name, min(metres) AS distance_m FROM planar WHERE metres <= 50 GROUP BY ALL
), tied AS (SELECT * FROM near QUALIFY distance_m <= min(distance_m) OVER (PARTITION BY lon, lat) + 0.001),
best AS (SELECT * FROM tied QUALIFY row_number() OVER (PARTITION BY lon, lat ORDER BY way_id) = 1)
SELECT *, coalesce(road_name = street, false) AS same_name FROM points LEFT JOIN best USING (lon, lat)
