WITH mended AS (
    SELECT *, regexp_replace(alt.district, '\x{FFFD}\x{FFFD}', 'а') AS mended, mended != alt.district AS changed
    FROM published_streets
)
SELECT town,
       CASE WHEN changed AND alt.name IS NOT NULL THEN alt.name || ' (' || mended || ')'
            ELSE street_key END AS street_key,
       count(*) AS entry_count, count(*) FILTER (changed) AS repaired_count,
       len(list_distinct(flatten(list(map_keys(h))))) AS house_count
FROM mended GROUP BY 1, 2
