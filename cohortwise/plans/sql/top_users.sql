-- The 100 highest user ids with a message sent (0).
SELECT DISTINCT user_id FROM user_events WHERE event_type = 0 AND user_id IS NOT NULL
ORDER BY user_id DESC LIMIT 100
