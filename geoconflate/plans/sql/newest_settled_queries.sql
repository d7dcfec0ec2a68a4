-- uses: settle_keystrokes
SELECT user_id AS query_id, event_id, town, text FROM settle_keystrokes
QUALIFY ts = max(ts) OVER (PARTITION BY user_id)
