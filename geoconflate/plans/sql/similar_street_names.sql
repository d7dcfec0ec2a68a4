-- uses: city_spellings
-- DuckDB counts edits in bytes, so each character is first given a one-byte code.
WITH pairs AS (
    SELECT city, a.street AS street_a, b.street AS street_b, a.address_count AS rows_a, b.address_count AS rows_b,
           list_distinct(string_split(a.street, '')) AS letters
    FROM city_spellings a JOIN city_spellings b USING (city)
    WHERE a.street < b.street AND abs(length(a.street) - length(b.street)) <= 2
)
SELECT city, street_a, street_b, levenshtein(
    array_to_string([chr(1 + coalesce(list_position(letters, c), 0)) FOR c IN string_split(street_a, '')], ''),
    array_to_string([chr(1 + coalesce(list_position(letters, c), 0)) FOR c IN string_split(street_b, '')], '')
)::INT AS distance, rows_a, rows_b
FROM pairs WHERE distance <= 2
