-- Last event type within 3 days of entry of March signups who didn't finish the funnel, by the step they stopped at.
WITH f AS (
  SELECT user_id, event1_time, CASE WHEN event2_time IS NULL THEN 1 WHEN event3_time IS NULL THEN 2
    WHEN event4_time IS NULL THEN 3 ELSE 4 END AS last_step FROM {event_funnel}
), latest AS (
  SELECT f.user_id, f.last_step, arg_max(e.event_type, (e.created_at, -e.event_type)) AS event_type
  FROM f JOIN user_events e ON e.user_id = f.user_id AND e.event_type IS NOT NULL AND e.created_at >= f.event1_time
   AND CAST(timezone('UTC', e.created_at) AS DATE) - CAST(timezone('UTC', f.event1_time) AS DATE) <= 3
  WHERE f.last_step < 4 GROUP BY f.user_id, f.last_step
), counts AS (SELECT last_step, event_type, count(*) AS users FROM latest GROUP BY ALL)
SELECT c.last_step, c.event_type, n.event_name, c.users, c.users / sum(c.users) OVER (PARTITION BY c.last_step) AS share
FROM counts c LEFT JOIN event_type_enum n ON n.enum = c.event_type
