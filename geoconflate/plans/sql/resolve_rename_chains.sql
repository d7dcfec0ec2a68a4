-- uses: prepare_renames
WITH RECURSIVE links AS MATERIALIZED (
    SELECT district, old_name AS here, min(name) AS successor, count(DISTINCT name) AS choices
    FROM prepare_renames WHERE district IS NOT NULL AND name != old_name GROUP BY ALL
), walks AS (
    SELECT district, here AS old_name, here, []::VARCHAR[] AS visited FROM links
    UNION ALL
    SELECT district, old_name, successor, list_append(visited, here)
    FROM walks JOIN links USING (district, here) WHERE choices = 1 AND NOT list_contains(visited, here)
), ends AS (SELECT * FROM walks QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY district, old_name))
SELECT district, old_name,
       CASE WHEN choices IS NULL THEN 'resolved' WHEN choices > 1 THEN 'ambiguous' ELSE 'cycle' END AS status,
       CASE WHEN choices IS NULL THEN here END AS final_name,
       CASE WHEN choices IS NULL THEN len(visited)::INT END AS hops
FROM ends LEFT JOIN links USING (district, here)
