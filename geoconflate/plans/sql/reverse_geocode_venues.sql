-- uses: usable_addresses
WITH venues AS (
    SELECT id AS node_id, tags['name'] AS name, lon, lat FROM map_nodes WHERE list_contains(map_keys(tags), 'amenity')
), pairs AS (
    SELECT node_id, street, number,
           12742000 * asin(sqrt(least(1, sin(radians(a.lat - v.lat) / 2) ^ 2
               + cos(radians(v.lat)) * cos(radians(a.lat)) * sin(radians(a.lon - v.lon) / 2) ^ 2))) AS distance_m
    FROM venues v JOIN usable_addresses a ON a.lat >= v.lat - 0.002 AND a.lat <= v.lat + 0.002
), best AS (
    SELECT * FROM pairs WHERE distance_m <= 200
    QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY distance_m, street, number) = 1
)
SELECT node_id, name, street, number, distance_m FROM venues LEFT JOIN best USING (node_id)
