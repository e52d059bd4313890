-- Users with a signup on a March 2025 UTC date, anchored on their first signup ever; no window.
WITH ev AS (
  SELECT user_id, event_type, created_at FROM user_events
  WHERE user_id IS NOT NULL AND event_type IN (20, 60, 44, 0)
), anchors AS (
  SELECT user_id, min(created_at) AS anchor FROM ev WHERE event_type = 20 GROUP BY user_id
  HAVING bool_or(CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-31')
)
SELECT a.user_id, a.anchor AS event1_time,
  min(CASE WHEN e.event_type = 60 THEN e.created_at END) AS event2_time,
  min(CASE WHEN e.event_type = 44 THEN e.created_at END) AS event3_time,
  min(CASE WHEN e.event_type = 0 THEN e.created_at END) AS event4_time
FROM anchors a LEFT JOIN ev e ON e.user_id = a.user_id AND e.created_at >= a.anchor
GROUP BY a.user_id, a.anchor
