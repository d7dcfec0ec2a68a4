-- uses: search_streets
SELECT town, count(*) AS labelled, count(*) FILTER (rank <= 1) AS top1, count(*) FILTER (rank <= 3) AS top3,
       count(rank) AS top10, avg(coalesce(1 / rank, 0)) AS mean_reciprocal_rank
FROM search_queries q LEFT JOIN search_streets s ON s.query_id = q.query_id AND s.street_key = q.picked_key
WHERE town IS NOT NULL AND picked_key IS NOT NULL GROUP BY town
