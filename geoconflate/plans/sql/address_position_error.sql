-- uses: usable_addresses, map_houses
WITH pairs AS (
    SELECT kind, h.id, street, number, city,
           12742000 * asin(sqrt(least(1, sin(radians(a.lat - h.lat) / 2) ^ 2
               + cos(radians(h.lat)) * cos(radians(a.lat)) * sin(radians(a.lon - h.lon) / 2) ^ 2))) AS distance_m
    FROM map_houses h JOIN usable_addresses a USING (street, number)
)
SELECT *, distance_m > 50 AS too_far FROM pairs WHERE distance_m <= 500
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY distance_m, city NULLS LAST) = 1
