-- uses: clean_addresses, homonym_streets
WITH houses AS (SELECT * FROM clean_addresses SEMI JOIN homonym_streets USING (street)),
sizes AS (SELECT street, district, count(*) AS size FROM houses GROUP BY ALL),
touching AS (
    SELECT DISTINCT street, a.district, b.district AS district_ref
    FROM houses a JOIN houses b USING (street)
    WHERE abs(a.lat - b.lat) < 0.001
      AND 12742000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ^ 2
          + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) <= 100
), firsts AS (
    SELECT t.*, own.size AS address_count, other.size AS ref_count
    FROM touching t
    JOIN sizes own ON own.street = t.street AND own.district = t.district
    JOIN sizes other ON other.street = t.street AND other.district = t.district_ref
    QUALIFY row_number() OVER (PARTITION BY t.street, t.district ORDER BY other.size DESC, district_ref) = 1
)
SELECT *, EXISTS (
    FROM curated_rules r
    WHERE kind = 'override' AND r.street = f.street AND r.district = f.district AND r.district_ref = f.district_ref
) AS has_rule
FROM firsts f WHERE district != district_ref
