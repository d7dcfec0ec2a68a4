WITH files AS (
    SELECT file_path, CASE WHEN json_valid(try(decode(payload))) THEN try(decode(payload)) ELSE '{}' END AS body
    FROM downloads WHERE file_path LIKE '%.geojson'
), items AS (
    SELECT file_path, unnest(list) AS item, generate_subscripts(list, 1) AS item_no
    FROM (SELECT file_path, json_extract(body, '$.features[*]') AS list FROM files)
), features AS (
    SELECT file_path, item_no, unnest(list) AS feature, generate_subscripts(list, 1) AS inner_no
    FROM (SELECT *, CASE WHEN (item ->> 'type') = 'FeatureCollection'
                         THEN json_extract(item, '$.features[*]') ELSE [item] END AS list FROM items)
), measured AS (
    SELECT *, feature ->> '$.properties.title' AS title,
           regexp_extract_all(feature ->> '$.geometry.coordinates', '[-+.0-9eE]+')::DOUBLE[] AS numbers
    FROM features
)
SELECT file_path, title, feature ->> '$.geometry.type' AS geometry_type,
       (list_min(numbers[2:-1:2]) + list_max(numbers[2:-1:2])) / 2 AS lat,
       (list_min(numbers[1:-1:2]) + list_max(numbers[1:-1:2])) / 2 AS lon
FROM measured WHERE title != '' AND len(numbers) > 1
QUALIFY row_number() OVER (PARTITION BY file_path, title ORDER BY item_no DESC, inner_no DESC) = 1
