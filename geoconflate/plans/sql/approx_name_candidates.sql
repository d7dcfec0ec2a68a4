-- uses: prepare_renames
WITH names AS (SELECT old_name AS name FROM prepare_renames UNION SELECT street FROM addresses),
words AS (SELECT name, ' ' || unnest(string_split(lower(name), ' ')) || ' ' AS word FROM names),
grams AS (SELECT DISTINCT name, substr(word, unnest(range(1, length(word) - 1)), 3) AS gram FROM words),
sized AS (SELECT *, count(*) OVER (PARTITION BY name) AS size FROM grams)
SELECT a.name AS old_name, b.name AS street, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b USING (gram)
WHERE a.name IN (SELECT old_name FROM prepare_renames) AND b.name IN (SELECT street FROM addresses) AND a.name != b.name
GROUP BY a.name, b.name, a.size, b.size HAVING similarity >= 0.7
