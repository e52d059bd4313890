-- Strictly ordered funnel: each step at or after the previous one, all within 3 UTC days of the anchor.
WITH ev AS (
  SELECT user_id, event_type, created_at, CAST(timezone('UTC', created_at) AS DATE) AS d
  FROM user_events WHERE user_id IS NOT NULL AND event_type IN (20, 60, 44, 0)
), s1 AS (
  SELECT user_id, min(created_at) AS t1 FROM ev
  WHERE event_type = 20
    AND created_at BETWEEN TIMESTAMPTZ '2025-03-01 00:00:00+00' AND TIMESTAMPTZ '2025-03-31 23:59:59.999999+00'
  GROUP BY user_id
), s2 AS (
  SELECT s.user_id, s.t1, min(e.created_at) AS t2 FROM s1 s LEFT JOIN ev e
    ON e.user_id = s.user_id AND e.event_type = 60 AND e.created_at >= s.t1
   AND date_diff('day', CAST(timezone('UTC', s.t1) AS DATE), e.d) <= 3
  GROUP BY s.user_id, s.t1
), s3 AS (
  SELECT s.user_id, s.t1, s.t2, min(e.created_at) AS t3 FROM s2 s LEFT JOIN ev e
    ON e.user_id = s.user_id AND e.event_type = 44 AND e.created_at >= s.t2
   AND date_diff('day', CAST(timezone('UTC', s.t1) AS DATE), e.d) <= 3
  GROUP BY s.user_id, s.t1, s.t2
), s4 AS (
  SELECT s.user_id, s.t1, s.t2, s.t3, min(e.created_at) AS t4 FROM s3 s LEFT JOIN ev e
    ON e.user_id = s.user_id AND e.event_type = 0 AND e.created_at >= s.t3
   AND date_diff('day', CAST(timezone('UTC', s.t1) AS DATE), e.d) <= 3
  GROUP BY s.user_id, s.t1, s.t2, s.t3
)
SELECT user_id, t1 AS event1_time, t2 AS event2_time, t3 AS event3_time, t4 AS event4_time FROM s4
