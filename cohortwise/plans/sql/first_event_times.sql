-- Earliest signup (20) per user.
SELECT user_id, min(created_at) AS first_time FROM user_events
WHERE event_type = 20 AND user_id IS NOT NULL GROUP BY user_id
