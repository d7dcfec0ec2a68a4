WITH type_words(code, word) AS (
    VALUES ('street', 'вулиця'), ('lane', 'провулок'), ('avenue', 'проспект'), ('slope', 'узвіз'),
           ('impasse', 'тупік'), ('embankment', 'набережна'), ('square', 'площа')
), documents AS (SELECT CASE WHEN json_valid(body) THEN body ELSE '{}' END AS body FROM rename_registers),
areas AS (
    SELECT member.value AS area FROM documents, json_each(body) member
    WHERE json_type(body) = 'OBJECT' AND member.key != 'lastUpdated'
), items AS (
    SELECT nullif(area ->> 'newAreaName', '') AS district, unnest(json_extract(area, '$.objects[*]')) AS item FROM areas
)
SELECT district,
       concat_ws(' ', regexp_replace(item ->> 'oldName', ' \(Зелмирівка\)', ''), was.word) AS old_name,
       concat_ws(' ', regexp_replace(item ->> 'newName', ' \(Зелмирівка\)', ''), now.word) AS name
FROM items
JOIN type_words was ON was.code = (item ->> 'type')
LEFT JOIN type_words now ON now.code = coalesce(nullif(item ->> 'newType', ''), was.code)
WHERE json_type(item, '$.oldName') = 'VARCHAR' AND json_type(item, '$.newName') = 'VARCHAR'
