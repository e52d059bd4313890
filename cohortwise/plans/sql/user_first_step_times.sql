-- Earliest time of each funnel step per user, over all time.
SELECT user_id,
  min(CASE WHEN event_type = 20 THEN created_at END) AS step1_time,
  min(CASE WHEN event_type = 60 THEN created_at END) AS step2_time,
  min(CASE WHEN event_type = 44 THEN created_at END) AS step3_time,
  min(CASE WHEN event_type = 0 THEN created_at END) AS step4_time
FROM user_events WHERE user_id IS NOT NULL AND event_type IN (20, 60, 44, 0)
GROUP BY user_id
