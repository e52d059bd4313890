-- In-range first signup and first signup ever of each March 2025 entrant.
WITH s AS (SELECT user_id, created_at FROM user_events WHERE event_type = 20 AND user_id IS NOT NULL),
a AS (
  SELECT user_id, min(created_at) AS anchor_time FROM s
  WHERE created_at BETWEEN TIMESTAMPTZ '2025-03-01 00:00:00+00' AND TIMESTAMPTZ '2025-03-31 23:59:59.999999+00'
  GROUP BY user_id
), f AS (SELECT user_id, min(created_at) AS first_ever_time FROM s GROUP BY user_id)
SELECT a.user_id, a.anchor_time, f.first_ever_time, f.first_ever_time < a.anchor_time AS signed_up_before
FROM a JOIN f USING (user_id)
