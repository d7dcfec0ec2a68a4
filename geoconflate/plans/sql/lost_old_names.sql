-- uses: match_cascade, street_dictionary, map_street_names
SELECT DISTINCT new_name AS street, m.old_name, d.old_name AS kept_old_name,
       CASE WHEN new_name IN (SELECT name FROM map_street_names) THEN 'other_name_kept' ELSE 'not_on_map' END AS reason
FROM match_cascade m LEFT JOIN street_dictionary d ON d.street = m.new_name
WHERE method != 'unmatched' AND d.old_name IS DISTINCT FROM m.old_name
