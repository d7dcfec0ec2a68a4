-- uses: qualify_addresses, applying_matches
SELECT coalesce(new_name, a.street) AS street, number, lat, lon, a.district, a.street AS source_street, hash
FROM qualify_addresses a
LEFT JOIN applying_matches m ON m.street = a.street AND m.district IS NOT DISTINCT FROM a.district
