-- uses: prepare_renames, street_keys, edit_distance_candidates
WITH spelt AS (
    SELECT k.district, r.name AS new_name, k.street AS oa_name, r.old_name, distance
    FROM (SELECT DISTINCT old_name, old_name AS street, 0 AS distance FROM prepare_renames
          UNION ALL SELECT old_name, street, distance FROM edit_distance_candidates WHERE NOT excluded)
    JOIN prepare_renames r USING (old_name) JOIN street_keys k USING (street)
    WHERE k.district IS NULL OR k.district = r.district
), aliased AS (
    SELECT DISTINCT k.district, r.name AS new_name, k.street AS oa_name, r.old_name
    FROM curated_rules JOIN prepare_renames r USING (old_name) JOIN street_keys k USING (street) WHERE kind = 'alias'
), after_exact AS (SELECT * EXCLUDE (distance), 'exact' AS method FROM spelt WHERE distance = 0),
after_edit1 AS (
    FROM after_exact UNION ALL
    SELECT * EXCLUDE (distance), 'edit1' FROM spelt p WHERE distance = 1 AND NOT EXISTS (
        FROM after_exact e WHERE e.old_name = p.old_name AND (e.district IS NULL OR e.district = p.district))
), after_edit2 AS (
    FROM after_edit1 UNION ALL
    SELECT * EXCLUDE (distance), 'edit2' FROM spelt p WHERE distance = 2 AND NOT EXISTS (
        FROM after_edit1 e WHERE e.old_name = p.old_name AND (e.district IS NULL OR e.district = p.district))
), after_alias AS (
    FROM after_edit2 UNION ALL
    SELECT *, 'alias' FROM aliased p WHERE NOT EXISTS (
        FROM after_edit2 e WHERE e.old_name = p.old_name AND (e.district IS NULL OR e.district = p.district))
)
FROM after_alias UNION ALL
SELECT NULL, name, NULL, old_name, 'unmatched' FROM prepare_renames ANTI JOIN after_alias USING (old_name)
