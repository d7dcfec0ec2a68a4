-- uses: street_points, published_houses
SELECT town, street_key, number, street_key || ', ' || number AS title, lat, lon FROM published_houses
UNION ALL SELECT town, street_key, NULL, street_key, lat, lon FROM street_points
