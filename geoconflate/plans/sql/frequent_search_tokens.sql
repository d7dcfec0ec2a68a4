-- uses: typed_tokens
SELECT token, count(DISTINCT query_id) AS query_estimate FROM typed_tokens
GROUP BY token HAVING 200 * query_estimate >= (SELECT count(DISTINCT query_id) FROM typed_tokens)
