-- uses: covered_address_points
SELECT c.district, count(*) AS address_count, count(DISTINCT street) AS street_count
FROM addresses LEFT JOIN covered_address_points c USING (lon, lat)
WHERE street IS NOT NULL AND number IS NOT NULL GROUP BY c.district
