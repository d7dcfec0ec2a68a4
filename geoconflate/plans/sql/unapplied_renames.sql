-- uses: rename_outcomes, match_cascade
SELECT district, old_name, name,
       CASE WHEN old_name IN (SELECT old_name FROM match_cascade WHERE method != 'unmatched')
            THEN 'matched_elsewhere' ELSE 'no_street' END AS reason
FROM rename_outcomes WHERE pass_no IS NULL
