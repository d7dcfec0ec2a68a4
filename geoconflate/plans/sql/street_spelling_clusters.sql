-- uses: city_spellings
-- DuckDB counts edits in bytes, so each character is first given a one-byte code.
WITH RECURSIVE pairs AS (
    SELECT city, a.street, b.street AS other, list_distinct(string_split(lower(a.street), '')) AS letters
    FROM city_spellings a JOIN city_spellings b USING (city) WHERE abs(length(a.street) - length(b.street)) <= 1
), links AS MATERIALIZED (
    SELECT city, street, other FROM pairs WHERE 1 >= levenshtein(
        array_to_string([chr(1 + coalesce(list_position(letters, c), 0)) FOR c IN string_split(lower(street), '')], ''),
        array_to_string([chr(1 + coalesce(list_position(letters, c), 0)) FOR c IN string_split(lower(other), '')], ''))
), reached AS (
    SELECT * FROM links
    UNION
    SELECT r.city, r.street, l.other FROM reached r JOIN links l ON l.city = r.city AND l.street = r.other
), clusters AS (
    SELECT r.city, r.street, first(other ORDER BY address_count DESC, other) AS canonical, count(*) AS cluster_size
    FROM reached r JOIN city_spellings s ON s.city = r.city AND s.street = r.other GROUP BY ALL
)
SELECT * FROM city_spellings JOIN clusters USING (city, street)
