-- All events (earliest delivery of each id) of users who signed up on a March 2025 UTC date.
SELECT id, user_id, event_type, created_at, received_at FROM user_events
WHERE user_id IN (SELECT user_id FROM user_events WHERE event_type = 20 AND user_id IS NOT NULL
                  AND CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-31')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, user_id NULLS FIRST, event_type NULLS FIRST, created_at) = 1
