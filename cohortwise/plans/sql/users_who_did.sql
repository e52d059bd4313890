-- Distinct users with a workspace event (60).
SELECT DISTINCT user_id FROM user_events WHERE event_type = 60 AND user_id IS NOT NULL
