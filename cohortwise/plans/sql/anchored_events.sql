-- Events of March 2025 entrants from their anchor on, with the UTC day offset.
WITH a AS (
  SELECT user_id, min(created_at) AS anchor_time FROM user_events
  WHERE event_type = 20 AND user_id IS NOT NULL
    AND created_at BETWEEN TIMESTAMPTZ '2025-03-01 00:00:00+00' AND TIMESTAMPTZ '2025-03-31 23:59:59.999999+00'
  GROUP BY user_id
), e AS (SELECT u.id, u.user_id, u.event_type, u.created_at, u.received_at, a.anchor_time FROM user_events u JOIN a USING (user_id)
  WHERE u.created_at >= a.anchor_time QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, u.user_id NULLS FIRST, event_type NULLS FIRST, created_at) = 1)
SELECT e.id, e.user_id, e.event_type, e.created_at, e.anchor_time,
  CAST(date_diff('day', CAST(timezone('UTC', e.anchor_time) AS DATE), CAST(timezone('UTC', e.created_at) AS DATE)) AS INTEGER) AS day_offset
FROM e
