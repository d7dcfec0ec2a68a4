-- uses: conflate_addresses, map_street_names, prepare_renames
WITH known AS (
    SELECT name AS street, name_ru, name_en, coalesce(registered.old_name, mapped.old_name) AS old_name
    FROM map_street_names mapped LEFT JOIN prepare_renames registered USING (name)
)
SELECT street, street AS name, name_ru, name_en, old_name
FROM (SELECT DISTINCT street FROM conflate_addresses) LEFT JOIN known USING (street)
