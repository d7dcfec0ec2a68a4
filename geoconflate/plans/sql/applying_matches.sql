-- uses: street_keys, match_cascade
SELECT k.*, new_name, old_name, method
FROM street_keys k JOIN match_cascade m ON m.oa_name = k.street WHERE m.district IS NULL OR m.district = k.district
