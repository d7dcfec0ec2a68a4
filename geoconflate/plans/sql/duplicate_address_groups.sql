-- uses: locate_addresses
SELECT street, number, district, count(*) AS row_count, count(DISTINCT hash) AS hash_count
FROM locate_addresses GROUP BY ALL HAVING count(*) > 1
