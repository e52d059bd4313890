-- Users with a message sent (0) but no signup (20) ever.
SELECT user_id, min(created_at) AS first_later_time FROM user_events
WHERE event_type = 0 AND user_id IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM user_events WHERE event_type = 20 AND user_id IS NOT NULL)
GROUP BY user_id
