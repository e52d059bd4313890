-- Four-step funnel: first signup (20) in March 2025 as anchor, later steps 60, 44, 0 within 3 UTC days.
WITH ev AS (
  SELECT user_id, event_type, created_at, CAST(timezone('UTC', created_at) AS DATE) AS d
  FROM user_events WHERE user_id IS NOT NULL AND event_type IN (20, 60, 44, 0)
), anchors AS (
  SELECT user_id, min(created_at) AS anchor FROM ev
  WHERE event_type = 20
    AND created_at BETWEEN TIMESTAMPTZ '2025-03-01 00:00:00+00' AND TIMESTAMPTZ '2025-03-31 23:59:59.999999+00'
  GROUP BY user_id
)
SELECT a.user_id, a.anchor AS event1_time,
  min(CASE WHEN e.event_type = 60 THEN e.created_at END) AS event2_time,
  min(CASE WHEN e.event_type = 44 THEN e.created_at END) AS event3_time,
  min(CASE WHEN e.event_type = 0 THEN e.created_at END) AS event4_time
FROM anchors a LEFT JOIN ev e
  ON e.user_id = a.user_id AND e.created_at >= a.anchor
 AND date_diff('day', CAST(timezone('UTC', a.anchor) AS DATE), e.d) <= 3
GROUP BY a.user_id, a.anchor
