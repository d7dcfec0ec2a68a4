-- uses: covered_address_points
SELECT hash, street, number, lon, lat, c.district
FROM addresses JOIN covered_address_points c USING (lon, lat)
WHERE street IS NOT NULL AND number IS NOT NULL
