WITH judged AS (
    SELECT name, rings, CASE
        WHEN name IS NULL THEN 'unnamed'
        WHEN rings IS NULL OR len(rings) = 0 THEN 'no_rings'
        WHEN len([1 FOR r IN rings IF r IS NULL]) > 0
          OR len([1 FOR p IN flatten(rings) IF p.lon IS NULL OR p.lat IS NULL]) > 0 THEN 'null_point'
        WHEN len([1 FOR r IN rings IF len(r) < 4]) > 0 THEN 'short_ring'
        WHEN len([1 FOR r IN rings IF r[1] != r[-1]]) > 0 THEN 'open_ring'
        ELSE 'ok' END AS status
    FROM boundaries WHERE admin_level = '7'
), usable AS (SELECT name, status, CASE WHEN status = 'ok' THEN rings END AS rings FROM judged)
SELECT name, status, len(rings)::INT AS ring_count, len(flatten(rings))::INT AS point_count,
       list_min([p.lon FOR p IN flatten(rings)]) AS min_lon, list_min([p.lat FOR p IN flatten(rings)]) AS min_lat,
       list_max([p.lon FOR p IN flatten(rings)]) AS max_lon, list_max([p.lat FOR p IN flatten(rings)]) AS max_lat
FROM usable
