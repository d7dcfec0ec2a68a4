-- uses: clean_addresses
SELECT DISTINCT street FROM clean_addresses GROUP BY street, number HAVING min(district) < max(district)
