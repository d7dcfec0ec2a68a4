-- uses: typed_tokens, published_houses
-- How well each token typed in a town hits each name or house number there.
-- DuckDB counts edits in bytes, so each character is first given a one-byte code.
WITH texts AS (
    SELECT town, unnest([alt.name, alt.name_ru, alt.name_en, alt.old_name]) AS text FROM published_streets
    UNION SELECT town, number FROM published_houses
), words AS (SELECT *, unnest(regexp_extract_all(lower(text), '[^ \t\n\v\f\r,-]+')) AS word FROM texts),
tokens AS (
    SELECT *, length(token) AS n, array_to_string(list_distinct(string_split(token, '')), '') AS letters
    FROM (SELECT DISTINCT town, token FROM typed_tokens)
), coded AS (
    SELECT town, token, word, n,
           array_to_string([chr(1 + instr(letters, c)::INT) FOR c IN string_split(token, '')], '') AS a,
           array_to_string([chr(1 + instr(letters, c)::INT) FOR c IN string_split(word, '')], '') AS b
    FROM tokens JOIN (SELECT DISTINCT town, word FROM words) USING (town)
    WHERE length(word) >= n - (n - 1) // 3
), measured AS MATERIALIZED (
    SELECT town, token, word, n,
           least(levenshtein(a, b),
                 list_min([levenshtein(a, substr(b, i, n)) FOR i IN range(1, length(b) - n + 2)])) AS d
    FROM coded
)
SELECT town, token, text, max(1000 * (n - d) // n) AS similarity
FROM measured JOIN words USING (town, word) WHERE d <= (n - 1) // 3 GROUP BY ALL
