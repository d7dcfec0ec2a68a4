-- uses: locate_addresses
SELECT street, number, district, hash, lon, lat FROM locate_addresses
QUALIFY count(*) OVER (PARTITION BY street, number, district) = 1
