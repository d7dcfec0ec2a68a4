-- uses: covered_address_points, rejected_addresses
WITH fates AS (
    SELECT city, CASE
        WHEN street IS NULL OR number IS NULL THEN 'incomplete'
        WHEN lon IS NULL OR lat IS NULL THEN 'no_point'
        WHEN NOT EXISTS (FROM covered_address_points c WHERE c.lon = a.lon AND c.lat = a.lat) THEN 'outside'
        WHEN EXISTS (FROM rejected_addresses r WHERE r.hash = a.hash) THEN 'rejected'
        ELSE 'kept' END AS fate
    FROM addresses a
)
SELECT city, fate, count(*) AS address_count FROM fates GROUP BY ALL
