-- uses: typed_tokens, field_hits
WITH scored AS (
    SELECT query_id, street_key, sum(weight * similarity)::BIGINT AS score, list(field) AS hit
    FROM (SELECT DISTINCT * FROM typed_tokens) JOIN field_hits USING (town, token) GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, street_key))::INT AS rank,
       street_key, score, [f FOR f IN ['name', 'name_ru', 'name_en', 'old_name'] IF list_contains(hit, f)] AS fields
FROM scored QUALIFY rank <= 10
