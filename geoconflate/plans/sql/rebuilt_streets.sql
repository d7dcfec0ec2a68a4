-- uses: build_gazetteer
SELECT '' AS town, street_key, struct_pack(name, name_ru, name_en, old_name, district) AS alt,
       map(list(number), list([lat, lon])) AS h
FROM build_gazetteer GROUP BY ALL
