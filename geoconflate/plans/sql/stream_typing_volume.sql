SELECT town, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour_start, count(*) AS event_count,
       count(DISTINCT user_id) AS user_count, count(*) FILTER (text = '') AS cleared_count
FROM (SELECT DISTINCT * FROM keystrokes WHERE ts IS NOT NULL) GROUP BY ALL
