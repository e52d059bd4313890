-- Cumulative step counts of the March funnel for every window from 0 to 14 days.
WITH ev AS (
  SELECT user_id, event_type, created_at, CAST(timezone('UTC', created_at) AS DATE) AS d
  FROM user_events WHERE user_id IS NOT NULL AND event_type IN (20, 60, 44, 0)
), anchors AS (
  SELECT user_id, min(created_at) AS anchor FROM ev
  WHERE event_type = 20
    AND created_at BETWEEN TIMESTAMPTZ '2025-03-01 00:00:00+00' AND TIMESTAMPTZ '2025-03-31 23:59:59.999999+00'
  GROUP BY user_id
), offsets AS (
  SELECT a.user_id,
    min(CASE WHEN e.event_type = 60 THEN date_diff('day', CAST(timezone('UTC', a.anchor) AS DATE), e.d) END) AS o2,
    min(CASE WHEN e.event_type = 44 THEN date_diff('day', CAST(timezone('UTC', a.anchor) AS DATE), e.d) END) AS o3,
    min(CASE WHEN e.event_type = 0 THEN date_diff('day', CAST(timezone('UTC', a.anchor) AS DATE), e.d) END) AS o4
  FROM anchors a LEFT JOIN ev e ON e.user_id = a.user_id AND e.created_at >= a.anchor
  GROUP BY a.user_id
), w AS (SELECT CAST(range AS INTEGER) AS window_days FROM range(0, 15))
SELECT w.window_days,
  count(o.user_id) AS event_1_count,
  count(o.user_id) FILTER (WHERE o2 <= window_days) AS event_2_count,
  count(o.user_id) FILTER (WHERE o2 <= window_days AND o3 <= window_days) AS event_3_count,
  count(o.user_id) FILTER (WHERE o2 <= window_days AND o3 <= window_days AND o4 <= window_days) AS event_4_count
FROM w LEFT JOIN offsets o ON TRUE
GROUP BY w.window_days
