WITH usable AS MATERIALIZED (
    SELECT row_number() OVER () AS polygon, name, admin_level, rings
    FROM boundaries
    WHERE name IS NOT NULL
      AND len([1 FOR r IN rings IF r IS NULL OR len(r) < 4 OR r[1] != r[-1]]) = 0
      AND len([1 FOR p IN flatten(rings) IF p.lon IS NULL OR p.lat IS NULL]) = 0
), rings AS (SELECT * EXCLUDE (rings), unnest(rings) AS ring FROM usable),
ends AS (SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings)
SELECT polygon, name, admin_level, a.lon AS x1, a.lat AS y1, b.lon AS x2, b.lat AS y2 FROM ends
