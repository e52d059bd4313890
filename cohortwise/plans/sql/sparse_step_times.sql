-- One row per distinct funnel-step event id (earliest delivery) with its time in its step's column.
WITH e AS (SELECT id, user_id, event_type, created_at FROM user_events WHERE event_type IN (20, 60, 44, 0)
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, user_id NULLS FIRST, event_type NULLS FIRST, created_at) = 1)
SELECT id, user_id,
  CASE WHEN event_type = 20 THEN created_at END AS step1_time,
  CASE WHEN event_type = 60 THEN created_at END AS step2_time,
  CASE WHEN event_type = 44 THEN created_at END AS step3_time,
  CASE WHEN event_type = 0 THEN created_at END AS step4_time
FROM e
