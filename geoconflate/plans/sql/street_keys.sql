-- uses: qualify_addresses
SELECT street, district, count(*) AS address_count FROM qualify_addresses GROUP BY ALL
