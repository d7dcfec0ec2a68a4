-- uses: register_to_renames
SELECT coalesce(district, '') || ' район' AS district, replace(old_name, ' (Зелмирівка)', '') AS old_name,
       coalesce((SELECT min(fixed_name) FROM curated_rules WHERE kind = 'fix' AND new_name = r.name), name) AS name
FROM register_to_renames r
UNION ALL
SELECT district, old_name, new_name FROM curated_rules
WHERE kind = 'add' AND old_name IS NOT NULL AND new_name IS NOT NULL
