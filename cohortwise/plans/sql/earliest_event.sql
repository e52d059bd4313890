-- User 1001's earliest signup: least created_at, then id, then received_at.
SELECT id, user_id, event_type, created_at, received_at FROM user_events
WHERE user_id = 1001 AND event_type = 20
ORDER BY created_at, id, received_at LIMIT 1
