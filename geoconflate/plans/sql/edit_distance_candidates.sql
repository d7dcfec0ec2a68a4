-- uses: prepare_renames
-- DuckDB counts edits in bytes, so each character is first given a one-byte code.
WITH pairs AS (
    SELECT old_name, street, regexp_extract_all(old_name, '(?s).') AS a, regexp_extract_all(street, '(?s).') AS b,
           list_distinct(a) AS letters
    FROM (SELECT DISTINCT old_name FROM prepare_renames)
    JOIN (SELECT DISTINCT street FROM addresses) ON abs(length(old_name) - length(street)) <= 2
    WHERE levenshtein(old_name, street) <= 8
), measured AS (
    SELECT old_name, street, levenshtein(
        array_to_string([chr(1 + coalesce(list_position(letters, c), 0)) FOR c IN a], ''),
        array_to_string([chr(1 + coalesce(list_position(letters, c), 0)) FOR c IN b], ''))::INT AS distance
    FROM pairs
)
SELECT *, EXISTS (
    FROM curated_rules r WHERE kind = 'exclude' AND r.old_name = m.old_name AND r.distance = m.distance
) AS excluded
FROM measured m WHERE distance IN (1, 2)
