-- uses: rebuilt_streets AS published_streets, country_wide_queries AS search_queries, typed_tokens, field_hits
WITH scored AS (
    SELECT query_id, street_key, sum(weight * similarity)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM typed_tokens) JOIN field_hits USING (town, token) GROUP BY ALL
    HAVING bool_or(length(token) >= 4
        AND token NOT IN ('вулиця', 'провулок', 'проспект', 'узвіз', 'тупік', 'набережна', 'площа'))
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, street_key))::INT AS rank,
       street_key, score
FROM scored QUALIFY rank <= 10
