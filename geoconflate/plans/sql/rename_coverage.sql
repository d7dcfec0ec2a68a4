-- uses: rename_outcomes
SELECT district, count(*) AS entries,
       count(*) FILTER (pass_no = 1) AS exact_count, count(*) FILTER (pass_no = 2) AS edit1_count,
       count(*) FILTER (pass_no = 3) AS edit2_count, count(*) FILTER (pass_no = 4) AS alias_count,
       count(*) - count(pass_no) AS unapplied_count, 1 - unapplied_count / entries AS applied_share
FROM rename_outcomes GROUP BY district
