-- User table rows against signup events in the log.
WITH s AS (SELECT user_id, min(created_at) AS first_signup_at FROM user_events
           WHERE event_type = 20 AND user_id IS NOT NULL GROUP BY user_id)
SELECT coalesce(u.user_id, s.user_id) AS user_id, u.created_at AS registered_at, s.first_signup_at,
  CASE WHEN u.user_id IS NOT NULL AND s.user_id IS NOT NULL THEN 'both'
       WHEN u.user_id IS NOT NULL THEN 'table_only' ELSE 'log_only' END AS category
FROM app_users u FULL JOIN s ON s.user_id = u.user_id
