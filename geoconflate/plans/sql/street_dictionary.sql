-- uses: export_street_names
WITH pruned AS (
    SELECT street, nullif(name_ru, '') AS name_ru, nullif(name_en, '') AS name_en, nullif(old_name, '') AS old_name
    FROM export_street_names
)
SELECT * FROM pruned
QUALIFY row_number() OVER (PARTITION BY street ORDER BY list_count([name_ru, name_en, old_name]) DESC,
    name_ru DESC NULLS LAST, name_en DESC NULLS LAST, old_name DESC NULLS LAST) = 1
