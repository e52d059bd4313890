-- Every signup event (earliest delivery of each id) tied at the user's earliest signup instant.
WITH e AS (
  SELECT id, user_id, event_type, created_at, received_at FROM user_events
  WHERE event_type = 20 AND user_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, user_id NULLS FIRST, event_type NULLS FIRST, created_at) = 1
)
SELECT id, user_id, event_type, created_at, received_at FROM e
WHERE created_at = (SELECT min(created_at) FROM e e2 WHERE e2.user_id = e.user_id)
