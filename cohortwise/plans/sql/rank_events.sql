-- Rank of each distinct signup event (earliest delivery) within its user by time; ties share a rank.
WITH e AS (SELECT id, user_id, created_at FROM user_events WHERE event_type = 20 AND user_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, user_id NULLS FIRST, event_type NULLS FIRST, created_at) = 1)
SELECT id, user_id, created_at, CAST(rank() OVER (PARTITION BY user_id ORDER BY created_at) AS INTEGER) AS event_rank
FROM e
