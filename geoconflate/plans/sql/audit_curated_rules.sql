-- uses: register_to_renames, prepare_renames
WITH counted AS (SELECT *, count(*) AS copies FROM curated_rules GROUP BY ALL)
SELECT *, CASE
    WHEN (kind = 'block' AND street != '' AND number != ''
        OR kind = 'override' AND street != '' AND district != '' AND district_ref != ''
        OR kind = 'alias' AND old_name != ''
        OR kind = 'exclude' AND old_name != '' AND distance IN (1, 2)
        OR kind = 'fix' AND new_name != '' AND fixed_name != ''
        OR kind = 'add' AND old_name != '' AND new_name != '') IS NOT TRUE THEN 'invalid'
    WHEN kind = 'alias' AND coalesce(street, '') = '' THEN 'no_target'
    WHEN kind = 'block' AND NOT EXISTS (FROM addresses a WHERE a.street = r.street AND a.number = r.number)
        OR kind IN ('override', 'alias') AND NOT EXISTS (FROM addresses a WHERE a.street = r.street)
        OR kind IN ('alias', 'exclude') AND NOT EXISTS (FROM prepare_renames p WHERE p.old_name = r.old_name)
        OR kind = 'fix' AND NOT EXISTS (FROM register_to_renames p WHERE p.name = r.new_name) THEN 'stale'
    ELSE 'ok' END AS status
FROM counted r
