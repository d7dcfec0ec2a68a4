-- uses: locate_addresses, rejected_addresses
SELECT * FROM locate_addresses ANTI JOIN rejected_addresses USING (hash)
