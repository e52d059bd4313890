-- All events (earliest delivery of each id) of four listed users, with names.
WITH e AS (
  SELECT id, user_id, event_type, created_at, received_at FROM user_events
  WHERE user_id IN (1001, 1000000002, 1000000003, 1000000004) QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, user_id NULLS FIRST, event_type NULLS FIRST, created_at) = 1
)
SELECT e.id, e.user_id, e.event_type, n.event_name, e.created_at, e.received_at
FROM e LEFT JOIN event_type_enum n ON n.enum = e.event_type
