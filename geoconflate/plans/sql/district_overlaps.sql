-- uses: locate_addresses
WITH claims AS (SELECT DISTINCT street, number, lon, lat, district FROM locate_addresses)
SELECT a.district AS district_a, b.district AS district_b,
       count(*) AS address_count, count(DISTINCT street) AS street_count
FROM claims a JOIN claims b USING (street, number, lon, lat)
WHERE a.district < b.district GROUP BY ALL
