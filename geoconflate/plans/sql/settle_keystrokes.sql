WITH marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) > INTERVAL 400 MILLISECONDS AS after_pause
    FROM (SELECT DISTINCT * FROM keystrokes WHERE user_id IS NOT NULL AND ts IS NOT NULL AND text != '')
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS burst FROM marked
)
SELECT event_id, user_id, (min(ts) OVER whole AT TIME ZONE 'UTC') AS started_at, ts AT TIME ZONE 'UTC' AS ts,
       town, text, count(*) OVER whole AS event_count
FROM numbered WINDOW whole AS (PARTITION BY user_id, burst)
QUALIFY row_number() OVER (PARTITION BY user_id, burst ORDER BY numbered.ts DESC, event_id DESC) = 1
