WITH files AS (
    SELECT file_path, CASE WHEN json_valid(try(decode(payload))) THEN try(decode(payload)) ELSE '[]' END AS body
    FROM downloads WHERE file_path LIKE '%.json'
), records AS (
    SELECT file_path, unnest(list) AS record, generate_subscripts(list, 1)::INT AS place
    FROM (SELECT file_path, json_extract(body, '$[*]') AS list FROM files)
), located AS (
    SELECT *, record ->> '$.info.label.title' AS title, try_cast(json_extract(record, '$.loc') AS DOUBLE[]) AS pair,
           CASE WHEN len(pair) = 2 AND list_count(pair) = 2 THEN pair
                ELSE try_cast(json_extract(record, ['$.lat', '$.lon']) AS DOUBLE[]) END AS point
    FROM records
)
SELECT file_path, title, min(place) AS position, max_by(point[1], place) AS lat, max_by(point[2], place) AS lon
FROM located WHERE title != '' AND list_count(point) = 2 GROUP BY ALL
