-- uses: usable_addresses, map_houses
WITH shown AS (
    SELECT DISTINCT number, a.lon, a.lat, true AS on_map FROM usable_addresses a JOIN map_houses h USING (number)
    WHERE abs(a.lat - h.lat) < 0.001
      AND 12742000 * asin(sqrt(least(1, sin(radians(h.lat - a.lat) / 2) ^ 2
          + cos(radians(a.lat)) * cos(radians(h.lat)) * sin(radians(h.lon - a.lon) / 2) ^ 2))) <= 50
)
SELECT city, street, count(*) AS address_count, count(*) - count(on_map) AS missing_count
FROM usable_addresses LEFT JOIN shown USING (number, lon, lat) GROUP BY ALL
