-- uses: published_houses
WITH at_each_zoom AS (
    SELECT town, street_key, number, zoom::INT AS zoom, floor(pow(2, zoom) * (lon + 180) / 360)::INT AS x,
           floor(pow(2, zoom) * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2)::INT AS y
    FROM published_houses, range(19) zooms(zoom)
    WHERE abs(lat) <= 85 AND lon >= -180 AND lon < 180
), fitting AS (FROM at_each_zoom QUALIFY zoom = 18 OR count(*) OVER (PARTITION BY town, zoom, x, y) <= 200),
chosen AS (FROM fitting QUALIFY zoom = min(zoom) OVER (PARTITION BY town, street_key, number))
SELECT town, street_key, zoom, x, y, count(number) AS house_count
FROM published_streets
LEFT JOIN published_houses USING (town, street_key)
LEFT JOIN chosen USING (town, street_key, number)
WHERE alt IS NOT NULL
GROUP BY ALL
