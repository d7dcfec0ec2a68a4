-- uses: prepare_renames, match_cascade, clean_addresses
WITH candidates AS (
    SELECT DISTINCT old_name, street
    FROM prepare_renames JOIN (SELECT DISTINCT street, district FROM clean_addresses) USING (district)
    WHERE old_name IN (SELECT old_name FROM match_cascade WHERE method = 'unmatched')
), worded AS (
    SELECT *, list_distinct(regexp_extract_all(replace(lower(old_name), '’', chr(39)), '[^ ]+')) AS a,
              list_distinct(regexp_extract_all(replace(lower(street), '’', chr(39)), '[^ ]+')) AS b,
              len(list_intersect(a, b))::INT AS shared_words, (len(a) + len(b) - 2 * shared_words)::INT AS extra_words
    FROM candidates
)
SELECT old_name, street, shared_words, extra_words,
       (row_number() OVER (PARTITION BY old_name ORDER BY extra_words, street))::INT AS rank
FROM worded WHERE shared_words >= 2 AND shared_words IN (len(a), len(b))
