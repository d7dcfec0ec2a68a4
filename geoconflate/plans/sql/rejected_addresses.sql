-- uses: locate_addresses
SELECT *, 'duplicate' AS reason FROM locate_addresses
QUALIFY count(*) OVER (PARTITION BY street, number, district) > 1
UNION ALL
SELECT hash, street, number, lon, lat, r.district, 'blocked'
FROM addresses
JOIN (SELECT DISTINCT street, number, district FROM curated_rules WHERE kind = 'block') r USING (street, number)
